"""Where intermediate tables go: the session's checkpoint folder, never a guess on a cluster."""

from __future__ import annotations

import pytest

from formsight.runtime import checkpoint_root


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, path):
        self.folder = path


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    def __init__(self, master, conf=None):
        self.sparkContext = _Context(master)
        self.conf = _Conf(conf or {})


def test_configured_folder_is_used():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert checkpoint_root(session) == "hdfs:///shared/ckpt"


def test_local_session_without_a_folder_gets_a_temporary_one():
    assert checkpoint_root(_Session("local[2]"))


def test_cluster_session_without_a_folder_fails():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))
