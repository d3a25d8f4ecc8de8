from datetime import date

import pytest

from playtally.jobs.studio_load import load_studio_reports
from playtally.sources.studio_files import STUDIO_LAYOUTS
from playtally.storage.files import Location
from playtally.storage.versioned import VersionedTable
from tests.support.comparing import sorted_rows

DAY = date(2024, 4, 1)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes one CSV per studio with its header and any given lines."""

    def write_reports(**lines_by_studio):
        for layout in STUDIO_LAYOUTS:
            studio_dir = tmp_path / "deliveries" / layout.studio
            studio_dir.mkdir(parents=True)
            lines = [",".join(layout.header), *lines_by_studio.get(layout.studio, [])]
            (studio_dir / "report.csv").write_bytes("\n".join(lines).encode())
        return tmp_path / "deliveries"

    return write_reports


def test_load_conforms_schemas_and_is_idempotent(spark, deliver, target):
    input_dir = deliver(
        cash=["2024-04-01,1,5.00", "2024-04-01,1,5.00", ",1,7.00"],
        bingo=["2024-04-01,2,SLOTS,pc,6.00,3"],
        poker=["2024-04-01,3,1.00,2,3,4.00,5.00"],
        reels=["2024-04-01,,-1.00,8,9"],
    )
    for _ in range(2):
        reports_df = load_studio_reports(spark, str(input_dir), target=target)
    assert sorted_rows(reports_df) == [
        ("bingo", DAY, 2, "SLOTS", "pc", 6, None, 3, None, None),
        *[("cash", DAY, 1, None, None, 5, None, None, None, None)] * 2,
        ("poker", DAY, 3, None, None, 1, 2, 3, 4, 5),
        ("reels", DAY, None, None, None, -1, 8, 9, None, None),
    ]
    quarantine_df = VersionedTable(Location(spark, target) / "quarantine").read()
    assert sorted_rows(quarantine_df.select("studio", "bookings")) == [("cash", 7)]


def test_load_preserves_special_characters_and_whitespace(spark, deliver):
    # Synthetic app names that cover CSV parsing edge cases.
    app_names = [
        *("", " ", " pad ", "\u00a0x", "#é😀", "null", "\\N"),
        *('"', '""', "\\", "a,b", "a\nb\r\nc", '"\0'),
    ]
    quoted_names = ['"' + name.replace('"', '""') + '"' for name in app_names]
    lines = [
        f"2024-04-01,{n},{field},,,"
        for n, field in enumerate([*quoted_names, "", " bare "])
    ]
    reports_df = load_studio_reports(spark, str(deliver(bingo=lines)))
    loaded_names = [
        app for _, app in sorted_rows(reports_df.select("campaign_id", "app"))
    ]
    assert loaded_names == [*app_names, None, " bare "]


# Synthetic malformed CSV files.
@pytest.mark.parametrize(
    "content",
    [
        "event_day,nar,campaign_id\n2024-04-01,1,2",
        "event_day,campaign_id\n2024-04-01,1",
        "event_day,campaign_id,nar,note\n2024-04-01,1,2,x",
        "event_day,campaign_id,nar\n2024-04-01,1,n/a",
    ],
    ids=["swapped columns", "missing column", "extra column", "malformed amount"],
)
def test_malformed_file_fails_load_without_committing(spark, deliver, target, content):
    input_dir = deliver()
    (input_dir / "cash" / "faulty.csv").write_text(content)
    with pytest.raises(Exception, match="faulty.csv"):
        load_studio_reports(spark, str(input_dir), target=target)
    assert not VersionedTable(Location(spark, target)).exists
    assert not VersionedTable(Location(spark, target) / "quarantine").exists
