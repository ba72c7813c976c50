"""Property-based tests for the workbook decoder on generated files. No Spark session is required."""

import io
import zipfile
from datetime import datetime

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from recoup.sources.xlsx import decode_batches
from tests.support import sample
from tests.support.tables import FILE_MODIFIED_AT, cell
from tests.support.workbooks import workbook

ALL_SHEETS_SELECTORS = [{"first": True, "names": ["any"], "tokens": [""]}]
VALID_WORKBOOK = workbook(sample.WORKBOOKS["deals/two amounts.xlsx"])

values = st.one_of(
    st.none(),
    st.integers(),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(st.characters(categories=["L", "N", "P", "S", "Zs"]), min_size=1),
    st.datetimes(datetime(1900, 3, 1)).map(lambda dt: dt.replace(microsecond=0)),
)
# Each edit simulates file corruption by replacing a few bytes at a given offset.
byte_edits_strategy = st.lists(
    st.tuples(st.integers(0, 10_000), st.integers(0, 9), st.binary(max_size=4))
)
property_test_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def decode(content: bytes) -> list[dict]:
    columns = [["a.xlsx"], [FILE_MODIFIED_AT], [content], [ALL_SHEETS_SELECTORS]]
    input_batch = pa.record_batch(
        columns, names=["file_path", "saved_at", "content", "wanted"]
    )
    return [
        row
        for batch in decode_batches(iter([input_batch]))
        for row in batch.to_pylist()
    ]


def edited(content: bytes, edits: list[tuple]) -> bytes:
    for offset, length, replacement in edits:
        offset %= len(content) + 1
        content = content[:offset] + replacement + content[offset + length :]
    return content


def assert_parsed_or_rejected(content: bytes) -> None:
    errors = [row["error"] for row in decode(content)]
    assert not any(errors) or len(errors) == 1


@property_test_settings
@given(st.lists(st.lists(values, max_size=5), max_size=4))
def test_round_trip_preserves_cell_values_and_positions(rows):
    expected = {
        (row_no, column): cell(value)
        for row_no, row in enumerate(rows, start=2)
        for column, value in enumerate(row)
        if value is not None
    }
    actual = {
        (row["row_no"], column): decoded_cell
        for row in decode(workbook({"sheet": [["header"], *rows]}))
        for column, decoded_cell in enumerate(row["cells"] or ())
        if decoded_cell
    }
    assert actual == expected


@property_test_settings
@given(byte_edits_strategy)
def test_corrupt_archive_does_not_fail_task(edits):
    assert_parsed_or_rejected(edited(VALID_WORKBOOK, edits))


@property_test_settings
@given(st.integers(0, 6), byte_edits_strategy)
def test_corrupt_archive_member_does_not_fail_task(corrupt_index, edits):
    source = zipfile.ZipFile(io.BytesIO(VALID_WORKBOOK))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as target:
        for index, name in enumerate(source.namelist()):
            target.writestr(
                name, edited(source.read(name), edits * (index == corrupt_index))
            )
    assert_parsed_or_rejected(buffer.getvalue())
