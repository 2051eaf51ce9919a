"""Read and write a cycle's published outputs: verdicts, exceedance rates and extracts."""

from __future__ import annotations

import functools
import logging
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swimmable.functions.text import pairing_label
from swimmable.labels import INDIVIDUAL_SAMPLE, PAIRING
from swimmable.quirks import Quirk
from swimmable.rules import Rules
from swimmable.sources.csv_files import read_csv, write_csv
from swimmable.sources.folders import Folder, StaleStateError
from swimmable.sources.publication import Publication, Writer
from swimmable.sources.rule_files import CycleFlags, bind_rules, require_rules
from swimmable.workspace import cached, materialize

log = logging.getLogger(__name__)

VERDICT_HEADER = ("AU", "Season", "SiteType", "ORW", "ASSESSMENT", "method")
VERDICT_SCHEMA = "au string, season string, site_type string, orw string, assessment string, method string"

RATE_HEADER = ("bact_pairing", "n_sample", "n_exceed", "exceed_rate", "ASSESSMENT")
RATE_SCHEMA = "pairing string, n_sample bigint, n_exceed bigint, exceed_rate double, assessment string"
_RATE_COLUMNS = ("n_sample", "n_exceed", "exceed_rate")

# Settings that do not affect which samples a verdict is based on.
_NON_SAMPLE_SETTINGS = ("history", "sample_limits", "failing_rate", "geomean_limits")


@dataclass(frozen=True)
class CycleFiles:
    """One cycle's outputs, each in its own folder.

    Outputs written in the same call replace their previous versions atomically via ``Publication``.
    """

    folder: Folder

    def publish(
        self, results: DataFrame, rules: Rules, switches: CycleFlags = CycleFlags()
    ) -> DataFrame:
        """Write the verdict file with its settings, and the rate file; return the verdicts."""
        verdict_cols = (*PAIRING, "assessment", "method")
        results = materialize(results.select(*verdict_cols, *_RATE_COLUMNS))
        verdicts = results.select(*verdict_cols)
        writers = {
            "verdicts": functools.partial(_write_verdicts, verdicts, rules, switches),
            "rates": _make_rate_writer(
                results.filter(F.col("method") == INDIVIDUAL_SAMPLE)
            ),
        }
        Publication(self.folder).replace(writers)
        return verdicts

    def write_rates(self, rates: DataFrame) -> None:
        Publication(self.folder).replace(
            {"rates": _make_rate_writer(self._settled(rates, "rates"))}
        )

    def write_extracts(
        self, extracts: Mapping[str, DataFrame], with_csv: bool
    ) -> dict[str, DataFrame]:
        """Write each method's sorted extract as Parquet and optionally CSV; return the stored rows.

        An existing CSV copy is always rewritten to keep the two formats in sync.
        """
        output_names = {method: f"{method.lower()}_extract" for method in extracts}
        writers = {}
        for method, name in output_names.items():
            writers[name] = functools.partial(Folder.store, rows=extracts[method])
            if with_csv or self.folder.has(f"{name}_csv"):
                writers[f"{name}_csv"] = functools.partial(write_csv, extracts[method])
        with ExitStack() as stack:
            # Unlike a materialized table, the cache preserves row order for a second write.
            if len(writers) > len(extracts) or any(map(self.folder.has, writers)):
                for df in extracts.values():
                    stack.enter_context(cached(df))
            Publication(self.folder).replace(writers)
        return {
            method: self.folder.spark.read.schema(df.schema).parquet(
                (self.folder / name).path
            )
            for (method, df), name in zip(
                extracts.items(), output_names.values(), strict=True
            )
        }

    def read_verdicts(self, rules: Rules | None = None) -> DataFrame:
        """Read the verdicts. Raises ``StaleStateError`` if ``rules`` would select other samples."""
        verdicts_folder = Publication(self.folder).locate("verdicts")
        if rules:
            require_rules(verdicts_folder, rules, free=_NON_SAMPLE_SETTINGS)
        return read_csv(verdicts_folder, VERDICT_SCHEMA)

    def quirks_for_review(self, requested: CycleFlags) -> Quirk:
        """Return the quirks used to compute the verdicts, which a review needs to explain them.

        Requesting different quirks raises ``StaleStateError``. Clean-up differences that change a
        reviewed unit's samples log a warning. Omitting an exclusion does not, since the excluded
        units have no verdicts.
        """
        recorded = (
            CycleFlags.load(Publication(self.folder).locate("verdicts")) or requested
        )
        if requested.quirks not in (Quirk.NONE, recorded.quirks):
            raise StaleStateError(
                f"{self.folder.path} was made with the quirks {recorded.quirks.name},"
                f" not {requested.quirks.name}"
            )
        omitted = (recorded.clean_ups - requested.clean_ups) & {"recode_aliases"}
        if mismatched := omitted | (requested.clean_ups - recorded.clean_ups):
            log.warning(
                "the review differs from %s in %s, so its samples may not explain the verdicts",
                self.folder.path,
                ", ".join(sorted(mismatched)),
            )
        return recorded.quirks

    def read_rates(self) -> DataFrame:
        return read_csv(Publication(self.folder).locate("rates"), RATE_SCHEMA)

    def _settled(self, rows: DataFrame, name: str) -> DataFrame:
        """Materialize ``rows`` if the output exists, since replacing it writes them twice."""
        return materialize(rows) if self.folder.has(name) else rows


def _write_verdicts(
    verdicts: DataFrame, rules: Rules, switches: CycleFlags, folder: Folder
) -> None:
    write_csv(verdicts, folder, VERDICT_HEADER)
    bind_rules(folder, rules)
    switches.save(folder)


def _make_rate_writer(rates: DataFrame) -> Writer:
    output_df = rates.select(
        pairing_label().alias("pairing"), *_RATE_COLUMNS, "assessment"
    )
    return functools.partial(write_csv, output_df, header=RATE_HEADER)
