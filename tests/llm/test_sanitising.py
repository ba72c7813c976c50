"""Test PII detection against reference regexes and disclosure scores against brute-force counts.

All names, addresses and numbers in these tests are synthetic.
"""

import hashlib
import re
from collections import Counter
from math import log
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recoup.llm.identifiers import PiiDetector, replace_spans
from recoup.llm.queries import personal_data_spans
from recoup.llm.sanitising import PrivacyConfig, revealing_terms, sanitise
from recoup.llm.sieve import BloomFilter, bloom_filter_join
from recoup.llm.texts import WORD, index_word_occurrences
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
)


def reference_find_identifiers(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [*map(int, re.findall("[0-9]", match))]

    def is_valid_card(match: str) -> bool:
        doubled = "".join(
            str(d * (1 + i % 2)) for i, d in enumerate(reversed(extract_digits(match)))
        )
        return (
            16 <= len(extract_digits(match)) <= 19
            and sum(extract_digits(doubled)) % 10 == 0
        )

    rules_by_kind = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules_by_kind.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [
    *"@.+- (_é٣a0",
    "a@b.c",
    "1.2.",
    "3.4",
    "0255",
    "256",
    "+1",
    "4111 1111",
    "11111111",
]


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_detector_finds_leftmost_valid_matches(text):
    assert [
        span[:3] for span in PiiDetector().find(text)
    ] == reference_find_identifiers(text)


@pytest.mark.parametrize("run", ["a", "1", "1.", "+1", "a@", "1 "])
def test_very_long_runs_take_linear_time(run):
    text = run * 300_000 + "! +. 1.2.3.4 a@b.cd"
    assert replace_spans(text, PiiDetector().find(text)).endswith("! +. [IP] [EMAIL]")


def test_overlapping_identifiers_and_names_are_fully_redacted():
    text = "😀 +1 10.20.30.40, Ada LOVELACE and Adam: 4111-1111-1111-1111"
    spans = PiiDetector(["Ada", "Ada Lovelace"]).find(text)
    assert [span.kind for span in spans] == ["ip", "card", "phone", "name"]
    assert replace_spans(text, spans) == "😀 [PHONE], [NAME] and Adam: [CARD]"


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aBé漢_1-. \n\u00a0\x00", max_size=12), min_size=1, max_size=5))
def test_word_occurrences_match_per_text_tokenization(texts):
    words, word_ids, text_indices = index_word_occurrences(texts)
    expected = [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in WORD.findall(text)
    ]
    assert [
        (text_index, words[word_id])
        for text_index, word_id in zip(text_indices, word_ids)
    ] == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members, non_members = ({f"{prefix}é{i}" for i in range(3000)} for prefix in "ab")
    bloom_filter = BloomFilter(
        spark.createDataFrame([(value,) for value in members], "term string"), "term"
    )
    assert (
        bloom_filter.passes(members).sum() == len(members)
        and bloom_filter.passes(non_members).sum() < 10
    )


def test_bloom_filter_join_keeps_all_rows_without_shuffling_unmatched(spark_at_scale):
    df = spark_at_scale.range(0, 3000, 1, 1).selectExpr(
        "id", "nullif(string(id), '1') AS key"
    )
    lookup_df = spark_at_scale.range(0, 3000, 100).selectExpr(
        "string(id) AS key", "id AS value"
    )
    joined_df = bloom_filter_join(df, lookup_df, "key", spread_by=["id"])
    rows = joined_df.selectExpr("id", "value", "spark_partition_id() AS task").collect()
    assert sorted(row[:2] for row in rows) == [
        (n, None if n % 100 else n) for n in range(3000)
    ]
    assert max(Counter(row.task for row in rows).values()) > 2950


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Return 200 documents, 9 of which share an email address and words that are rare elsewhere."""
    rng = Random(9)
    texts = [
        f"{prose(rng, 30)} Quillon Zyxwurst writes: qz@example.org" for _ in range(9)
    ]
    texts += ["Ask ZYXWURST about it."]
    texts += ["Copied note on Vexbury from 10.0.0.1"] * 5
    texts += [f"{prose(rng, 30)} writes quickly" for _ in range(185)]
    return [*enumerate(texts)]


def test_disclosure_is_mutual_information_over_information_content(
    spark_at_scale, corpus
):
    terms = revealing_terms(documents(spark_at_scale, corpus)).collect()
    partial_disclosure = pytest.approx(log(9 / 10 / (9 / 200)) / log(200 / 9))
    duplicate_doc_terms = [
        "copied",
        "cop*",
        "note",
        "not*",
        "on",
        "vexbury",
        "vex*",
        "from",
        "fro*",
    ]
    expected = [
        ("quillon", pytest.approx(1.0), "qui*"),
        ("zyx*", partial_disclosure, "[REMOVED]"),
        ("zyxwurst", partial_disclosure, "[REMOVED]"),
        *[(term, pytest.approx(1.0), "[REMOVED]") for term in duplicate_doc_terms],
    ]
    assert sorted(terms) == sorted(expected)


def test_redacts_revealing_terms_across_corpus_and_preserves_other_texts(
    spark_at_scale, corpus
):
    sanitised = {
        row.doc_id: row for row in sanitise(documents(spark_at_scale, corpus)).collect()
    }
    assert sanitised[0].text.endswith(" qui* [REMOVED] writes: [EMAIL]")
    assert [span.kind for span in sanitised[0].spans] == ["email", "term", "term"]
    assert sanitised[9].text == "Ask [REMOVED] about it."
    assert sanitised[9].spans == [("term", 4, 12, "[REMOVED]")]
    assert sanitised[10].text == "[REMOVED] " * 5 + "[IP]"
    assert all(sanitised[doc_id].text == text for doc_id, text in corpus[15:])


def test_protects_rare_entities_and_ignores_chance_cooccurrences(spark):
    texts = ["ask Quillon at a@example.org", *["ask Vexbury at b@example.org"] * 2]
    # This address is in 1 of 20 texts, so a word seen once can easily co-occur with it by chance.
    texts += ["ask politely at help@example.org", *["ask at help@example.org"] * 99]
    texts += ["ask at home"] * (2000 - len(texts))
    docs_df = documents(spark, [*enumerate(texts)])
    name_terms = {"quillon", "qui*", "vexbury", "vex*"}
    assert {row.term for row in revealing_terms(docs_df).collect()} == name_terms
    unfiltered_terms = revealing_terms(docs_df, PrivacyConfig(max_chance=1)).collect()
    assert {row.term for row in unfiltered_terms} == name_terms | {"politely", "pol*"}


def test_cooccurrence_is_counted_across_the_whole_document(spark_at_scale):
    body = "and so on " * 200
    texts = [f"Quillon {body} a@example.org", f"Zyxwurst {body} 10.0.0.1 b@example.org"]
    texts += [f"Vexbury {body} c@example.org", f"{body} Vexbury c@example.org"] * 3
    docs_df = documents(spark_at_scale, [*enumerate(texts + ["and so on"] * 2000)])
    sanitised = sanitise(docs_df).filter("size(spans) > 0").orderBy("doc_id").collect()
    assert [row.text for row in sanitised] == [
        f"[REMOVED] {body} [EMAIL]",
        f"[REMOVED] {body} [IP] [EMAIL]",
        *[f"[REMOVED] {body} [EMAIL]", f"{body} [REMOVED] [EMAIL]"] * 3,
    ]


def test_pruning_common_terms_and_equivalent_entities_preserves_disclosure(spark):
    rng, rows = Random(4), []
    for _ in range(300):
        hosts = {int(rng.expovariate(0.1)) for _ in range(rng.randrange(4))}
        words = {f"w{int(rng.expovariate(0.02))}" for _ in range(25)}
        words |= {f"h{host}" for host in hosts if rng.random() < 0.8}
        rows.append(({f"10.0.{host}.{n}" for host in hosts for n in (1, 2)}, words))
    doc_counts = Counter(item for entities, words in rows for item in entities | words)
    joint_counts = Counter(
        (e, word) for entities, words in rows for e in entities for word in words
    )
    max_scores = Counter()
    for (entity, word), joint_count in joint_counts.items():
        prior = doc_counts[entity] / len(rows)
        max_scores[word] = max(
            max_scores[word], log(joint_count / doc_counts[word] / prior) / -log(prior)
        )

    texts = [", ".join([*sorted(words), *sorted(entities)]) for entities, words in rows]
    config = PrivacyConfig(max_disclosure=0.6, max_chance=1, generalise={}.get)
    terms = revealing_terms(documents(spark, [*enumerate(texts)]), config).collect()
    expected = {
        word: disclosure for word, disclosure in max_scores.items() if disclosure > 0.6
    }
    assert 0 < len(expected) < len(max_scores)
    assert {row.term: row.disclosure for row in terms} == pytest.approx(expected)


def test_applies_custom_taxonomy_and_disclosure_threshold(spark, corpus):
    taxonomy = {"quillon": "person", "quickly": "person"}
    config = PrivacyConfig(max_disclosure=0.99, generalise=taxonomy.get)
    sanitised = sanitise(documents(spark, corpus), config).filter("doc_id = 0").first()
    assert sanitised.text.endswith(" person Zyxwurst writes: [EMAIL]")


def test_sanitise_handles_edge_case_rows(spark):
    addresses = " and ".join(f"user{i}@example.org" for i in range(3000))
    rows = [*make_edge_case_rows(), (None, "a@b.cd"), (11, addresses), (11, addresses)]
    sanitised = sanitise(documents(spark, rows)).collect()
    expected = [
        (doc_id, text and re.sub(r"\S+@\S+", "[EMAIL]", text)) for doc_id, text in rows
    ]
    assert sorted([(row.doc_id, row.text) for row in sanitised], key=str) == sorted(
        expected, key=str
    )
    assert_conflicting_columns_preserved(sanitised)


def test_personal_data_spans_are_ordered_by_kind_and_start(spark, tmp_path):
    rows = [(1, "é 1.2.3.4 a@b.cd c@d.ef"), (2, None)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected_spans = "email:10:16,email:17:23,ip:2:9"
    assert sorted(personal_data_spans(spark, str(tmp_path)).collect()) == [
        (
            1,
            2,
            1,
            0,
            0,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
            expected_spans,
        ),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []
