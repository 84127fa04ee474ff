"""Default job arguments.

The library never reads the system clock, so results are reproducible. These values correspond to
the July 2020 monthly close. The CLI overrides the dates with ones derived from the current date.
"""

from datetime import date, datetime

from punctua.periods import Month

RUN_DATE = date(2020, 8, 15)
MONTH = Month.before(RUN_DATE)
YEAR = MONTH.start.year
DRILL_DOWN_LABEL = "Quorvane, Ilzabet"

# Boundary timestamps between consecutive load batches.
LOAD_CUTOFFS = (datetime(2020, 7, 1), datetime(2020, 8, 1))
