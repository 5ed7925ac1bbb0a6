"""A sharing transport over local files, standing in for the HTTP server in tests.

A POST to ``file://<dir>/.../query`` answers with the recorded reply stored at
that path and keeps the request body beside it; a GET of ``file://<path>``
answers with the file's bytes. A URL ending in ``?expired`` is refused; a task that
then asks again gets the reply without these endings.
"""

from __future__ import annotations

import os

from pyspark import TaskContext


def transport(method: str, url: str, token, body):
    if url.endswith("?expired"):
        return 403, b""
    path = url[len("file://"):]
    if method == "POST":
        with open(path + ".request", "wb") as handle:
            handle.write(body or b"")
    if not os.path.exists(path):
        return 404, b""
    with open(path, "rb") as handle:
        content = handle.read()
    renewed = method == "POST" and TaskContext.get() is not None
    return 200, content.replace(b"?expired", b"") if renewed else content
