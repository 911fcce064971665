from types import SimpleNamespace

import pytest

from selftrace.session import work_dir


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_dir(SimpleNamespace(sparkContext=context, conf={}))
