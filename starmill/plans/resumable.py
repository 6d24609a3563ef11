"""A checkpointed star schema load that resumes after the last completed stage on restart."""

from __future__ import annotations

from collections.abc import Callable

from starmill.incremental.fact_loads import WATERMARK
from starmill.plans.star_load import (
    check_star,
    write_dimensions,
    write_fact_and_quarantines,
)
from starmill.quality.cleaning import CLEANING_RULES, write_cleaned
from starmill.sources.staging import Staging
from starmill.sources.store import Store

# Each stage's write function, and the checks that must pass before the stage commits.
STAGES = {
    "cleaning": (write_cleaned, ()),
    "dimensions": (write_dimensions, ()),
    "fact": (write_fact_and_quarantines, (check_star,)),
}


def load_star_in_stages(
    store: Store,
    staging: Staging,
    run_id: str,
    on_progress: Callable[[str], None] | None = None,
) -> None:
    """Load the star schema; rerunning with the same ``run_id`` skips completed stages.

    Stages share tables through a draft store scoped to the run, and each stage's tables are
    committed atomically with its completion marker. Readers see the previous version until all
    stages finish. ``on_progress`` receives ``"<stage> written"``, then ``"<stage> finished"``.
    """
    report_progress = on_progress or (lambda event: None)
    draft = store.draft(run_id)
    for stage_name, (write_stage, checks) in STAGES.items():
        if stage_name in draft.snapshot().notes.get("finished", []):
            continue
        with draft.load() as load:
            cleaned_tables = {
                table: load.read(table)
                for table in CLEANING_RULES
                if table.name in load.tables
            }
            write_stage(load, staging.replacing(cleaned_tables))
            report_progress(f"{stage_name} written")
            for check in checks:
                check(load, staging)
            load.notes.setdefault("finished", []).append(stage_name)
        report_progress(f"{stage_name} finished")

    published_runs = store.snapshot().notes.get("published_runs", [])
    if run_id not in published_runs:
        with store.load(fresh=True) as load:
            draft_snapshot = draft.snapshot()
            load.adopt(draft_snapshot)
            load.notes[WATERMARK] = draft_snapshot.notes[WATERMARK]
            load.notes["published_runs"] = [*published_runs, run_id]
