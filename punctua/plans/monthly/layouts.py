"""User-facing file titles and column headers of the published reports."""

from punctua.operators.lookups import OPERATOR_KEYS
from punctua.rules import Headings
from punctua.sinks.csv_files import ReportLayout

CLUB_LAYOUT = ReportLayout(
    "Ninety_Percent_Club",
    {
        "user_report_label": "Operator",
        "logon_id": "LogonID",
        "departures": "Actual Departures",
        "on_time": "On-Time Departures",
        "early": "Early Departures",
        "late": "Late Departures",
        "on_time_pct": "OTP",
    },
    order=OPERATOR_KEYS,
)

OPERATORS_LAYOUT = ReportLayout(
    "Operators",
    {
        name: CLUB_LAYOUT.headings[name]
        for name in (*OPERATOR_KEYS, "departures", "on_time")
    },
    order=OPERATOR_KEYS,
)

ROUTE_COLUMNS = ("route", "on_time_pct", "early_pct", "late_pct")
ROUTE_HEADINGS = {
    Headings.UPPER: ("ROUTE", "ON-TIME %", "EARLY %", "LATE %"),
    Headings.TITLE: ("Route", "On-Time %", "Early %", "Late %"),
}

DETAIL_TITLE = "Operator_Detail"
TOTAL_LABEL = "TOTAL"


def route_layout(headings: Headings = Headings.UPPER) -> ReportLayout:
    """Return the route report layout for the given header style."""
    column_headers = dict(
        zip(ROUTE_COLUMNS, ROUTE_HEADINGS[Headings(headings)], strict=True)
    )
    return ReportLayout("Route_OTP", column_headers, order=("row_no",))
