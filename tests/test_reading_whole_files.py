"""Readers keep every row of files as users have them: long records, extra columns, no header."""

import pytest
from pyspark.errors import PySparkException

from genehood.sources.fasta import fasta_records
from genehood.sources.orf_tables import read_orf_table


@pytest.mark.parametrize("block", range(1, 9))
def test_wanted_records_equal_the_unfiltered_ones(spark, block):
    text = [">w_1", "AAA", ">x_2", "DDD", "EEE", "FFF", ">w_3", "GGG", ">x_4", "HHH", ">w_5"]
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate(text)], "path string, line_no long, line string")
    wanted = spark.createDataFrame([("f", 0), ("f", 6), ("f", 10)], "path string, record_no long")
    found = {r.header: r.sequence for r in fasta_records(lines, block, only=wanted).collect()}
    assert found == {"w_1": "AAA", "w_3": "GGG", "w_5": ""}


def test_tables_with_extra_and_reordered_columns(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("note\tprotein\tgenome\tend\tstart\tstrand\nx\tc_1\t007\t90\t1\t1\ny\tc_2\t007\t190\t100\t-1\n")
    rows = sorted(map(tuple, read_orf_table(spark, str(tmp_path)).collect()))
    assert rows == [("007", "c_1", 1, 90, 1), ("007", "c_2", 100, 190, -1)]
    (tmp_path / "b.tsv").write_text("c_3\t200\t290\t1\n")
    with pytest.raises(PySparkException, match="no header"):
        read_orf_table(spark, str(tmp_path)).collect()
