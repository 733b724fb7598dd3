"""Pure Python reference implementations for testing Spark graph searches and package extraction."""

from __future__ import annotations

import io
import json
import random
import zipfile
from collections.abc import Iterable, Iterator

Edges = Iterable[tuple[str, str]]


def random_edges(seed: int, vertices: int, edges: int) -> list[tuple[str, str]]:
    """Generate random edges, which may include duplicates, self-loops and cycles."""
    randrange = random.Random(seed).randrange
    return [
        (f"v{randrange(vertices):02d}", f"v{randrange(vertices):02d}")
        for _ in range(edges)
    ]


def make_chain_edges(length: int, prefix: str = "c") -> list[tuple[str, str]]:
    return [(f"{prefix}{n:02d}", f"{prefix}{n + 1:02d}") for n in range(length)]


def get_vertices(edges: Edges) -> list[str]:
    return sorted({vertex for edge in edges for vertex in edge})


def distances(start: str, edges: Edges) -> dict[str, int]:
    hop_counts, queue = {start: 0}, [start]
    for vertex in queue:
        for src, dst in edges:
            if src == vertex and dst not in hop_counts:
                hop_counts[dst] = hop_counts[vertex] + 1
                queue.append(dst)
    return hop_counts


def find_simple_paths(edges: Edges, max_hops: int) -> list[tuple[str, ...]]:
    edge_set = set(edges)
    paths = [(vertex,) for vertex in get_vertices(edge_set)]
    for path in paths:
        if len(path) <= max_hops:
            paths += [
                (*path, dst)
                for src, dst in edge_set
                if src == path[-1] and dst not in path
            ]
    return [path for path in paths if len(path) > 1]


def iter_package_entries(content: bytes) -> Iterator[tuple[str, str, str, str | None]]:
    """Yield (kind, entry name, status, first line) for each package definition and connection."""
    package = zipfile.ZipFile(io.BytesIO(content))
    for name in package.namelist():
        parts = name.split("/")
        if len(parts) == 3 and parts[0] == "Explore" and name.endswith(".zip"):
            yield "definition", name, *_read_first_line(
                package.read(name), "bin/@3.bin"
            )
        if len(parts) == 2 and parts[0] == "SYS" and name.endswith("Connection.zip"):
            yield "connection", name, *_read_first_line(
                package.read(name), "connection.json"
            )


def _read_first_line(content: bytes, member: str) -> tuple[str, str | None]:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return "bad_zip", None
    archive = zipfile.ZipFile(io.BytesIO(content))
    if member not in archive.namelist():
        return "no_entry", None
    try:
        line = archive.read(member).replace(b"\r", b"\n").split(b"\n")[0].decode()
        return (
            ("ok", line) if isinstance(json.loads(line), dict) else ("bad_json", None)
        )
    except ValueError:
        return "bad_json", None
