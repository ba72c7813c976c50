"""CLI entry point for ``python -m recoup.llm``, with one command per corpus query."""

from recoup.cli import main
from recoup.llm import queries

COMMANDS = (
    queries.url_verdicts,
    queries.page_main_text,
    queries.quality_rule_verdicts,
    queries.importance_sample,
    queries.simhash_groups,
    queries.document_fingerprints,
    queries.personal_data_spans,
    queries.raked_mixture,
    queries.packed_pieces,
    queries.huffman_token_files,
)

if __name__ == "__main__":
    main(functions={command.__name__: command for command in COMMANDS})
