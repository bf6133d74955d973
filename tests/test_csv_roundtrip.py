"""Round trip: rows written by Python's csv writer come back exactly from the parser."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tradelens import schema
from tradelens.sources.csv_lines import accepted_rows, parse_trade_lines

ORDER = ["product_name", "value", "year", "importer_name", "exporter_id", "sitc2_code",
         "importer_id", "exporter_name"]

# Made-up text with the characters that need quoting: commas, quotes, blanks.
text = st.text(alphabet=st.sampled_from(list("ab ,\"'éç-;")), min_size=1, max_size=12)
row = st.fixed_dictionaries({
    "year": st.integers(min_value=1990, max_value=2030),
    "exporter_id": st.one_of(st.none(), text), "exporter_name": text,
    "importer_id": st.one_of(st.none(), text), "importer_name": text,
    "sitc2_code": st.one_of(st.none(), st.from_regex(r"[0-9]{6}", fullmatch=True)),
    "product_name": st.one_of(st.none(), text),
    "value": st.one_of(st.none(), st.integers(min_value=-10**15, max_value=10**15)),
})


def to_lines(rows):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(ORDER)
    for r in rows:
        writer.writerow(["" if r[c] is None else r[c] for c in ORDER])
    return out.getvalue().split("\n")[:-1]


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=10, max_size=40))
def test_written_rows_parse_back(spark, rows):
    lines = to_lines(rows)
    df = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(lines)],
                               schema.TRADE_CSV_LINES)
    got = {r.line_no: r for r in accepted_rows(parse_trade_lines(df)).collect()}
    expected = dict(enumerate(rows, start=2))
    header = lines[0]
    for i, r in expected.items():
        if lines[i - 1] == header:
            # A data line equal to the header is skipped as a repeated header.
            assert i not in got
            continue
        assert i in got, lines[i - 1]
        for c in ORDER:
            want = r[c] if not (isinstance(r[c], str) and r[c] == "") else None
            assert got[i][c] == want, (c, lines[i - 1])
