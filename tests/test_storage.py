"""Where intermediate data may lie."""

from types import SimpleNamespace

import pytest

from usagescope.sources.storage import checkpoint_root


def test_a_cluster_needs_a_shared_checkpoint_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
