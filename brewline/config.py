"""Business rules of the coffee-sales feature job, kept as data.

Every operator takes its patterns and vocabularies from a :class:`SalesRules`
instance, so the same operators can be pointed at another till format by
passing different rules.  :data:`DEFAULT_RULES` holds the rules of the
four-country till log.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The sale record as the tills write it: ten name=value pairs inside
# "SaleTransaction{...}".  Quotes around values are optional (the timestamp's are
# required, userId has none), values are not escaped and may hold commas.
# Group order: uuid, timestamp, type, size, price, offer, discount, userId,
# country, city.  The pattern must match a whole line.
RECORD_PATTERN = (
    r"SaleTransaction\{uuid='?([A-Fa-f0-9\-]+)'?,timestamp='(.*)',type='?(.*?)'?,"
    r"size='?(.{1,3}?)'?,price='?(.*?)'?,offer='?(.*?)'?,discount='?(.*?)'?,"
    r"userId=(\d*),country='?(.*?)'?,city='?(.*?)'?\}"
)


@dataclass(frozen=True)
class RecordGuard:
    """Cheap necessary conditions of a record pattern, tested before it.

    Every line that fits the pattern starts with ``prefix``, ends with
    ``suffix`` and contains a match of each regular expression in
    ``required_patterns``.  A line failing any of them cannot fit, so the full
    pattern runs only on lines that pass.  This matters for near misses: the
    optional quotes let each field match in several ways, and a line that
    fails late (e.g. text after the closing brace, or a negative userId) makes
    the full pattern try all their combinations before it gives up.
    """

    prefix: str
    suffix: str
    required_patterns: tuple[str, ...] = ()


# Necessary conditions of RECORD_PATTERN: its fixed start and end, and the
# digits-only userId between its neighbouring keys.
RECORD_GUARD = RecordGuard(
    prefix="SaleTransaction{uuid=",
    suffix="}",
    required_patterns=(r",userId=\d*,country=",),
)

# Names given to the ten captured groups, in group order.
RECORD_FIELDS = (
    "uuid",
    "timestamp",
    "type",
    "size",
    "price",
    "offer",
    "discount",
    "user_id",
    "country",
    "city",
)

# Key names used when a sale is written back as text (userId keeps its camel case).
RECORD_KEYS = (
    "uuid",
    "timestamp",
    "type",
    "size",
    "price",
    "offer",
    "discount",
    "userId",
    "country",
    "city",
)

# English month abbreviations accepted in UK sale times; "Sept" also means September.
UK_MONTHS = {
    "Jan": 1,
    "Feb": 2,
    "Mar": 3,
    "Apr": 4,
    "May": 5,
    "Jun": 6,
    "Jul": 7,
    "Aug": 8,
    "Sep": 9,
    "Sept": 9,
    "Oct": 10,
    "Nov": 11,
    "Dec": 12,
}


@dataclass(frozen=True)
class CountryFormat:
    """How one country writes its sale time and its price.

    ``time_pattern`` is a whole-text regular expression with six groups;
    ``time_groups`` names, for year, month, day, hour, minute and second, the
    group (1-based) that holds it.  A month group may hold a name from
    ``month_names`` instead of a number.  ``price_pattern`` is a whole-text
    regular expression whose group 1 is the amount.
    """

    time_pattern: str
    time_groups: tuple[int, int, int, int, int, int]
    price_pattern: str
    month_names: dict[str, int] | None = None


# Local notations of the four countries (whole-text patterns):
#   UK      "d MMM yyyy HH:mm:ss", day optionally followed by st/nd/rd/th; "£" + 2 decimals
#   ITALY   "d/M/yyyy HH:mm:ss";                                         "€" + 0 to 2 decimals
#   JAPAN   "yyyy年M月d日 HH時mm分ss秒";                                  "¥" (U+00A5) + integer
#   CANADA  "M/d/yyyy HH:mm:ss";                                         "CAD$" + 2 decimals
COUNTRY_FORMATS = {
    "UK": CountryFormat(
        time_pattern=(
            r"(\d{1,2})(?:st|nd|rd|th)? (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sept|Sep|Oct|Nov|Dec)"
            r" (\d{4}) (\d{2}):(\d{2}):(\d{2})"
        ),
        time_groups=(3, 2, 1, 4, 5, 6),
        price_pattern=r"£(\d+\.\d{2})",
        month_names=UK_MONTHS,
    ),
    "ITALY": CountryFormat(
        time_pattern=r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})",
        time_groups=(3, 2, 1, 4, 5, 6),
        price_pattern=r"€(\d+(?:\.\d{1,2})?)",
    ),
    "JAPAN": CountryFormat(
        time_pattern=r"(\d{4})年(\d{1,2})月(\d{1,2})日 (\d{2})時(\d{2})分(\d{2})秒",
        time_groups=(1, 2, 3, 4, 5, 6),
        price_pattern=r"¥(\d+)",
    ),
    "CANADA": CountryFormat(
        time_pattern=r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})",
        time_groups=(3, 1, 2, 4, 5, 6),
        price_pattern=r"CAD\$(\d+\.\d{2})",
    ),
}

# One-hot vocabulary of coffee types: label -> slot (0 to 3), matched exactly.
TYPE_SLOTS = {
    "italian": 0,
    "espresso": 0,
    "イタリア": 0,
    "brazilian": 1,
    "ブラジル": 1,
    "colombian": 2,
    "コロンビア": 2,
    "blend": 3,
    "ブレンド": 3,
}

# One-hot vocabulary of cup sizes, largest first: label -> slot, matched exactly.
SIZE_SLOTS = {
    "GG": 0,
    "XL": 0,
    "超大": 0,
    "G": 1,
    "L": 1,
    "大": 1,
    "M": 2,
    "中": 2,
    "P": 3,
    "S": 3,
    "小": 3,
}

# Data-quality checks in evaluation order; a rejected row carries the first that fails.
REJECT_REASONS = (
    "invalid_user_id",
    "unknown_country",
    "invalid_timestamp",
    "missing_fx_day",
    "missing_fx_currency",
    "invalid_price",
    "unknown_city",
    "missing_weather_day",
    "missing_weather_location",
    "invalid_type",
    "invalid_size",
)

# Bounds used for scaling when the weather table is empty.
EMPTY_WEATHER_BOUNDS = (-75.0, 75.0)


@dataclass(frozen=True)
class SalesRules:
    """All parameters of the sales feature job."""

    countries: dict[str, CountryFormat] = field(default_factory=lambda: dict(COUNTRY_FORMATS))
    type_slots: dict[str, int] = field(default_factory=lambda: dict(TYPE_SLOTS))
    size_slots: dict[str, int] = field(default_factory=lambda: dict(SIZE_SLOTS))
    base_currency: str = "GBP"
    empty_weather_bounds: tuple[float, float] = EMPTY_WEATHER_BOUNDS
    # Dimension tables above this many rows are joined without a broadcast.
    max_broadcast_rows: int = 1_000_000


DEFAULT_RULES = SalesRules()
