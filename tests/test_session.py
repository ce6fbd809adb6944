import os

import pytest

from ledgerflow.session import shared_root


class _RefusingConf:
    """Runtime config that holds no checkpoint folder and refuses to take one."""

    def get(self, key, default=None):
        return default

    def set(self, key, value):
        raise RuntimeError("cannot modify core setting")


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self, master):
        self.conf = _RefusingConf()
        self.sparkContext = _Context(master)


def test_local_session_without_setting_gets_one_folder():
    session = _Session("local[2]")
    first = shared_root(session)
    assert os.path.isdir(first)
    assert shared_root(session) == first


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        shared_root(_Session("spark://cluster:7077"))
