import pytest
from pyspark.errors import AnalysisException

from parkcast.llm import cli
from tests.support import create_df, collect_sorted_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in cli.JOBS)


def test_job_writes_output_and_does_not_overwrite(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    pages_df = create_df(
        spark, "page_id bigint, url string, html string", [(1, None, "<p>Some text")]
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    argv = ["page_texts", "--data", str(tmp_path), "--out", out_dir]
    cli.main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        cli.main(argv)
    assert collect_sorted_rows(spark.read.parquet(out_dir), "page_id", "text") == [
        (1, "Some text")
    ]
