import pytest

from kestrel.session import output_dir, shared_dir
from kestrel.sources.sinks import latest_output, mark_complete


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = f"file:{folder}/context-id"


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value


class _Session:
    """Stands in for a session: only the settings and context that shared_dir reads."""

    def __init__(self, checkpoint_dir, master):
        self.conf = _Conf(checkpoint_dir)
        self.sparkContext = _Context(master)


def test_shared_dir_uses_the_configured_folder():
    session = _Session("/shared/checkpoints", "yarn")
    assert shared_dir(session) == "/shared/checkpoints"
    assert session.sparkContext.folder == "file:/shared/checkpoints/context-id"


def test_shared_dir_falls_back_only_in_local_mode():
    local = _Session(None, "local[2]")
    first = shared_dir(local)
    assert first.startswith("file:") and shared_dir(local) == first
    with pytest.raises(RuntimeError):
        shared_dir(_Session(None, "yarn"))


def test_each_run_gets_a_new_folder_and_the_latest_complete_one_wins(spark, out_dir):
    first = output_dir(spark, "job", out_dir)
    second = output_dir(spark, "job", out_dir)
    assert first != second and first < second and first.startswith(out_dir)
    spark.range(3).write.parquet(first)
    mark_complete(spark, first)
    assert latest_output(spark, out_dir).endswith(first.rsplit("/", 1)[1])
    spark.range(5).write.parquet(second)
    assert latest_output(spark, out_dir).endswith(first.rsplit("/", 1)[1])
    mark_complete(spark, second)
    assert latest_output(spark, out_dir).endswith(second.rsplit("/", 1)[1])
