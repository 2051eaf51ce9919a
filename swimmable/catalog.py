"""Registry of the jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from swimmable.plans import (
    analysis,
    archive,
    audit,
    cycle,
    deliveries,
    exceedance,
    geomean,
    legacy,
    quality,
    review,
    seasons,
    status,
)
from swimmable.streaming import activity, assessment, change_feed
from swimmable.streaming.job import StreamJob

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the public functions whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = _discover_jobs(
    cycle,
    exceedance,
    geomean,
    legacy,
    review,
    audit,
    deliveries,
    archive,
    status,
    seasons,
    quality,
    analysis,
    assessment,
    activity,
    change_feed,
)

STREAMS: dict[str, type[StreamJob]] = {
    "alerts": assessment.ExceedanceAlerts,
    "rates": assessment.LiveRates,
    "windows": assessment.LiveWindows,
    "loads": activity.WeeklyLoads,
    "campaigns": activity.SamplingCampaigns,
    "deliveries": change_feed.DeliveryUpserts,
}
