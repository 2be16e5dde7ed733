import pytest

from spotwatt.llm.__main__ import QUERIES, main
from spotwatt.llm.tables import read_corpus_table


def test_query_writes_one_row_per_document(spark, tiny_data, tmp_path):
    output_path = str(tmp_path / "groups")
    main(["simhash_groups", tiny_data, output_path])
    output_df = spark.read.parquet(output_path)
    assert output_df.columns == ["doc_id", "fingerprint", "component_id"]
    assert output_df.count() == read_corpus_table(spark, tiny_data, "documents").count()


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in QUERIES)
