import pytest
from pyspark.sql.functions import concat_ws, lit, raise_error

from riverstage.llm.stages import SUCCESS_MARKER, fingerprint_input_files, run_stages
from tests.llm.corpus import documents, records


class StubPipeline:
    """Three stages that append their names to each text; one can be made to fail mid-write."""

    def __init__(self, folder) -> None:
        self.folder, self.calls = folder, []

    def run(self, docs_df, failing=None) -> list:
        def make_stage(name: str):
            def append_name(_spark, df, _data_dir):
                self.calls.append(name)
                suffix = (
                    raise_error("stopped on purpose") if name == failing else lit(name)
                )
                return df.withColumn(
                    "text", concat_ws("", "text", suffix.cast("string"))
                )

            return name, append_name

        result_df = run_stages(
            [make_stage(name) for name in "abc"], docs_df, "", str(self.folder)
        )
        return sorted(row["text"] for row in records(result_df))

    def finished(self) -> list[str]:
        return sorted(
            marker.parent.name[:3] for marker in self.folder.glob(f"*/{SUCCESS_MARKER}")
        )


@pytest.fixture
def chain(tmp_path) -> StubPipeline:
    return StubPipeline(tmp_path / "work [1]")


def test_keeps_only_final_checkpoint_and_reuses_it_on_rerun(chain):
    docs_df = documents([(1, "x"), (2, None)])
    assert chain.run(docs_df) == chain.run(docs_df) == ["abc", "xabc"]
    assert (chain.calls, chain.finished()) == (["a", "b", "c"], ["3-c"])


def test_resumes_after_failure_and_preserves_output_of_earlier_runs(chain):
    docs_df = documents([(1, "x"), (1, "x")])
    with pytest.raises(Exception, match="on purpose"):
        chain.run(docs_df, failing="b")
    existing_paths = set(chain.folder.iterdir())
    assert chain.run(docs_df) == ["xabc", "xabc"]
    assert (chain.calls, chain.finished()) == (["a", "b", "b", "c"], ["1-a", "3-c"])
    assert existing_paths <= set(chain.folder.iterdir())


def test_empty_input_returns_empty_output(chain):
    assert chain.run(documents([])) == chain.run(documents([])) == []


def test_fingerprint_changes_only_when_input_files_change(spark, tmp_path):
    folder, fingerprints = str(tmp_path / "table"), []
    for mode in ("append", "append", "overwrite"):
        documents([(1, "x")]).write.parquet(folder, mode)
        fingerprints.append(fingerprint_input_files(spark.read.parquet(folder)))
    assert len(set(fingerprints)) == 3
    assert fingerprint_input_files(spark.read.parquet(folder)) == fingerprints[-1]
