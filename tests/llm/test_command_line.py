from tallylog.llm import __main__ as command
from tallylog.llm import dataset


def test_cli_writes_plan_output(spark, small_data, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "get_session", lambda: spark)
    command.main(
        ["document_fingerprints", small_data, "--output", str(tmp_path / "prints")]
    )
    output_df = spark.read.parquet(str(tmp_path / "prints"))
    assert output_df.count() == dataset.read_documents(spark, small_data).count()
