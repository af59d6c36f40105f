"""Share server-requested backoffs between callers on different executors."""

from __future__ import annotations

from urllib.parse import quote

import pyarrow.fs


class PauseBoard:
    """A folder with one small file per remote system, holding the time at which its backoff expires.

    `uri` must be a fully qualified URI that Arrow can open on every executor. Backoffs are shared by all runs that use
    the same folder and survive restarts. There is no locking: if two backoffs are written concurrently, the shorter
    may overwrite the longer, but the caller that received the longer one still honors it.
    """

    def __init__(self, uri: str):
        self._files, self._folder = pyarrow.fs.FileSystem.from_uri(uri)

    def paused_until(self, system: str | None) -> float:
        """Return when the latest backoff for `system` expires, in Unix epoch seconds, or 0 if none was recorded."""
        try:
            with self._files.open_input_stream(self._path(system)) as stream:
                return float(stream.read() or 0)
        except FileNotFoundError:
            return 0.0

    def post(self, system: str | None, resume_at: float) -> None:
        """Record a backoff for `system` until `resume_at`, unless the existing one expires later."""
        if resume_at > self.paused_until(system):
            self._files.create_dir(self._folder)
            with self._files.open_output_stream(self._path(system)) as stream:
                # Use a fixed width so that concurrent writers cannot leave a mix of two values.
                stream.write(f"{resume_at:020.3f}".encode())

    def _path(self, system: str | None) -> str:
        return f"{self._folder}/{quote(system or 'unnamed', safe='')}.pause"
