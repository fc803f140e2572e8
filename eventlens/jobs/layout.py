"""Directory layout for job outputs and checkpoints."""

from dataclasses import dataclass

from eventlens.streaming.runner import Runner


def _subfolder_property(name: str) -> property:
    return property(lambda folder: folder.path(name))


@dataclass(frozen=True)
class DataFolder:
    """Root folder shared by a deployment's jobs, on any file system accessible to all executors."""

    root: str

    log = _subfolder_property("log")
    lake = _subfolder_property("lake")
    window_counts = _subfolder_property("window_counts")
    reports = _subfolder_property("reports")
    quarantine = _subfolder_property("quarantine")
    consumer_metrics = _subfolder_property("consumer_metrics")
    totals = _subfolder_property("totals")
    request_outcomes = _subfolder_property("request_outcomes")
    refused_files = _subfolder_property("refused_files")
    oversized = _subfolder_property("oversized")
    metric_samples = _subfolder_property("metric_samples")
    partition_offsets = _subfolder_property("partition_offsets")
    advised_ticks = _subfolder_property("advised_ticks")
    advice = _subfolder_property("advice")
    gauges = _subfolder_property("gauges")

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def runner(self, name: str, drain: bool) -> Runner:
        return Runner(self.path(f"checkpoints/{name}"), drain)
