"""Per-studio layouts and a reader for the CSV reports that studios deliver."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from playtally.sources.tables import STUDIO_REPORTS
from playtally.storage.files import Location

# RFC 4180 with a header. An empty field is null, and "" is an empty string.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class StudioLayout:
    """A studio's CSV columns after `event_day` and `campaign_id`, mapped to conformed names."""

    studio: str
    conformed_names: dict[str, str]

    @property
    def header(self) -> list[str]:
        """The columns of a delivered file, in order."""
        return ["event_day", "campaign_id", *self.conformed_names]


STUDIO_LAYOUTS = (
    StudioLayout("cash", {"nar": "bookings"}),
    StudioLayout(
        "bingo",
        {
            "app": "app",
            "platform": "platform",
            "gross_bookings": "bookings",
            "new_users": "installs",
        },
    ),
    StudioLayout(
        "poker",
        {
            "transactional_bookings": "bookings",
            "daily_active_users": "daily_active_users",
            "previous_day_installs": "installs",
            "previous_day_ua_spend": "ua_spend",
            "advertising_revenue": "advertising_revenue",
        },
    ),
    StudioLayout(
        "reels",
        {
            "transactional_bookings": "bookings",
            "daily_active_users": "daily_active_users",
            "installs": "installs",
        },
    ),
)
STUDIOS = tuple(layout.studio for layout in STUDIO_LAYOUTS)


def read_studio_files(delivery_dir: Location, layout: StudioLayout) -> DataFrame:
    """Read all files in `<delivery_dir>/<studio>`, failing on an invalid header or value."""
    schema = ", ".join(
        f"{name} {STUDIO_REPORTS.columns[name]}" for name in layout.header
    )
    reader = delivery_dir.spark.read.schema(schema).options(
        **CSV_DIALECT,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        # Spark reads any string that equals the null marker as null, and by default that includes
        # "". With a marker that no file contains, only an empty field is null.
        nullValue=uuid4().hex,
    )
    return reader.csv((delivery_dir / layout.studio).uri)
