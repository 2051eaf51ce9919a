"""Atomic replacement of a group of outputs."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import functions as F

from swimmable.sources.folders import Folder, IncompleteOutputError

Writer = Callable[[Folder], object]


@dataclass(frozen=True)
class Publication:
    """Named outputs in a folder, with a manifest that points to the committed copy of each.

    Each output is stored in a subfolder of the same name, where users expect it. While that is
    being overwritten, the manifest points to a complete staging copy of the new outputs. If a job
    fails at any point, readers see either all the old outputs or all the new ones. Concurrent
    writers are not supported.
    """

    folder: Folder

    def locate(self, name: str) -> Folder:
        """Return an output's committed folder; raise ``IncompleteOutputError`` if there is none."""
        if name not in (locations := self._places()):
            raise IncompleteOutputError(
                f"{name} in {self.folder.path}: missing or unfinished"
            )
        return self.folder / locations[name]

    def replace(self, writers: Mapping[str, Writer]) -> None:
        """Write each named output to its subfolder, leaving other outputs unchanged."""
        staging_dir = f"_standby-{uuid.uuid4().hex}"
        existing_outputs = list(filter(self.folder.has, writers))
        if existing_outputs:
            self._write(writers, prefix=f"{staging_dir}/")
            # Truncate first, so even readers that bypass the manifest never mix old and new data.
            empty_df = self.folder.spark.range(0).select(F.lit(""))
            for name in existing_outputs:
                empty_df.write.mode("overwrite").text((self.folder / name).path)
        self._write(writers, prefix="")
        if existing_outputs:
            (self.folder / staging_dir).discard()

    def _write(self, writers: Mapping[str, Writer], prefix: str) -> None:
        """Write the outputs, then commit them all with a single rename of a new manifest."""
        for name, write in writers.items():
            write(self.folder / f"{prefix}{name}")
        locations = self._places() | {name: f"{prefix}{name}" for name in writers}
        self._manifests.write_text("draft", json.dumps(locations))
        self._manifests.rename("draft", f"{self._latest() + 1}.json")

    def _places(self) -> dict[str, str]:
        latest = self._latest()
        return json.loads(self._manifests.read_text(f"{latest}.json")) if latest else {}

    def _latest(self) -> int:
        stems = (name.removesuffix(".json") for name in self._manifests.sizes())
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)

    @property
    def _manifests(self) -> Folder:
        return self.folder / "_manifests"
