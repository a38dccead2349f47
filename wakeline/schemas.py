"""Column names and explicit schemas for the input tables and the entry table."""

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

LANES = ("1", "2", "3", "4", "5", "6")
GRADES = ("A1", "A2", "B1", "B2")

# The seven bet types: short name -> (label on the result page, combination column, payout column).
BET_TYPES = {
    "sanrentan": ("3連単", "sanrentan_combo", "sanrentan_payout"),
    "sanrenpuku": ("3連複", "sanrenpuku_combo", "sanrenpuku_payout"),
    "niren_tan": ("2連単", "niren_tan_combo", "niren_tan_payout"),
    "niren_puku": ("2連複", "niren_puku_combo", "niren_puku_payout"),
    "kakuren": ("拡連複", "kakuren_combos", "kakuren_payouts"),
    "tansho": ("単勝", "tansho_waku", "tansho_payout"),
    "fukusho": ("複勝", "fukusho_wakus", "fukusho_payouts"),
}
# Bet types with multiple winners per race; their columns hold pipe-delimited lists.
LIST_BET_TYPES = ("kakuren", "fukusho")

# The 37 entry columns in file order, grouped by source.
RACE_COLUMNS = ["race_id", "date", "jcd", "venue", "race_no"]
CARD_COLUMNS = [
    "reg_no",
    "player_name",
    "branch",
    "age",
    "grade",
    "motor_no",
    "boat_no",
]
FINISH_COLUMNS = ["rank", "result_time"]
START_COLUMNS = ["course", "st"]
PAYOUT_COLUMNS = [column for _, *columns in BET_TYPES.values() for column in columns]
CONDITION_COLUMNS = [
    "temp",
    "weather",
    "wind_speed",
    "water_temp",
    "wave_height",
    "kimari_te",
]
RESULT_COLUMNS = [*FINISH_COLUMNS, *START_COLUMNS, *PAYOUT_COLUMNS, *CONDITION_COLUMNS]
ENTRY_COLUMNS = [*RACE_COLUMNS, "waku", *CARD_COLUMNS, *RESULT_COLUMNS]

ENTRY_SCHEMA = StructType(
    [
        StructField(c, IntegerType() if c == "race_no" else StringType())
        for c in ENTRY_COLUMNS
    ]
)
ENTRY_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in ENTRY_SCHEMA
)

INPUT_TABLES = {
    "race_pages": (
        "page_id bigint, url string, html string, fetched_at timestamp, http_status int, "
        "attempt int, failure string, collector_id bigint"
    ),
    "raw_responses": (
        "response_id bigint, url string, content_type string, body binary, fetched_at timestamp"
    ),
    "entry_archive": f"row_id bigint, file_month string, saved_at timestamp, {ENTRY_DDL}",
    "partial_lines": (
        "file_id bigint, line_no int, collector_id bigint, file_month string, line_text string"
    ),
    "checkpoint_saves": (
        "save_id bigint, collector_id bigint, file_month string, written_at timestamp, body string"
    ),
    "collector_runs": (
        "run_id bigint, collector_id bigint, file_month string, started_at timestamp, "
        "ended_at timestamp, exit_code int, error_text string, repo_url string"
    ),
    "venues": "jcd string, venue string",
}
