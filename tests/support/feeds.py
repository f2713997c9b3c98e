"""Expected final output of the streaming jobs that consume responses, computed in pure Python."""

from collections import Counter
from datetime import timedelta

from tests.support import plain


def paged_rows(data_dir: str) -> list[tuple]:
    """Return the valid TJMG (Minas Gerais) rows, each with its page's landing timestamp."""
    landed_at = {
        (page.doc_id, page.seq): page.landed_at
        for page in plain.responses(data_dir, "tjmg")
    }
    return [
        (*row[:3], landed_at[row[:2]], *row[3:])
        for row in plain.clean(plain.tjmg_rows(data_dir))
    ]


def run_completeness(data_dir: str) -> list[tuple]:
    """Return the planned and landed page counts, completion flag and completion time of each TJMG run."""
    expected = []
    for doc_id, responses in plain.group_by_key(
        plain.responses(data_dir, "tjmg"), lambda r: r.doc_id
    ).items():
        searches = [r for r in responses if r.seq == 0 and r.total is not None]
        planned_offsets = [
            offset for search in searches for offset in range(0, search.total + 1, 50)
        ]
        valid_pages = plain.group_by_key(
            (r for r in responses if r.verdict == "OK"), lambda r: r.start_row
        )
        landing_times = [
            min(r.landed_at for r in valid_pages[offset])
            for offset in planned_offsets
            if valid_pages[offset]
        ]
        is_complete = len(landing_times) == len(planned_offsets) > 0
        completed_at = (
            max(*landing_times, searches[0].landed_at) if is_complete else None
        )
        expected.append(
            (
                doc_id,
                len(planned_offsets),
                len(landing_times),
                is_complete,
                completed_at,
            )
        )
    return expected


def landing_hours(data_dir: str) -> list[tuple]:
    """Aggregate responses by court and hour: total count, total body length, and malformed and late counts."""
    by_court_hour = plain.group_by_key(
        plain.responses(data_dir),
        lambda r: (r.run.court, r.landed_at.replace(minute=0, second=0, microsecond=0)),
    )
    return [
        (
            *key,
            len(responses),
            sum(len(r.body or "") for r in responses),
            Counter(r.verdict for r in responses)["ENVELOPE_MALFORMED"],
            sum(
                r.landed_at - r.run.started_at > timedelta(minutes=30)
                for r in responses
            ),
        )
        for key, responses in by_court_hour.items()
    ]
