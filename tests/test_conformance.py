"""Storage conformance checks detect common bugs in storage clients."""

import os
from datetime import timedelta
from urllib.parse import unquote

import pyarrow as pa
import pytest
from shelflife.sources.listing import (
    children,
    describe_file,
    described,
    get_mounted_path,
    open_uri,
)


def make_faulty_stores(lake) -> dict:
    def remove_by_prefix(uri: str) -> bool:
        siblings = list(children(uri.rpartition("/")[0]))
        return any(
            [
                lake.remove_folder(child.uri)
                for child in siblings
                if child.uri.startswith(uri)
            ]
        )

    def list_with_wrong_timezone(folder: str):
        for child in map(described, children(folder)):
            yield child._replace(
                written_at=child.written_at and child.written_at + timedelta(hours=1)
            )

    return {
        "decodes names": {"remove_file": lambda uri: lake.remove_file(unquote(uri))},
        "takes a folder for a prefix": {"remove_folder": remove_by_prefix},
        "has the wrong time zone": {"children": list_with_wrong_timezone},
    }


def test_mounted_file_metadata_matches_arrow_and_delete_via_symlink_is_rejected(
    lake, tmp_path
):
    (tmp_path / "part").write_text("data")
    os.symlink(tmp_path, get_mounted_path(lake.uri("link")))
    filesystem, path = open_uri(uri := lake.uri("link/part"))
    with pytest.raises(PermissionError):
        lake.remove_file(uri)
    assert describe_file(uri) == (uri, False, 4, filesystem.get_file_info(path).mtime)
    assert not any(
        map(describe_file, [lake.uri("link"), f"{uri}/below", f"{uri}.absent"])
    )
