"""Sale-day parsing.

Workbooks carry the sale day as free text.  The model accepts only two shapes: ISO
``yyyy-MM-dd`` and day-first ``d/M/yyyy`` (one or two digit day and month).
Everything else -- datetimes, two-digit years, spreadsheet serials, other
separators, padded text -- is NULL, as is a shape-valid text naming a day that
does not exist (``30/02/2023``).  ``recover_date`` reads those other forms, for
reports on what the model rejects.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two accepted sale-day shapes and the pattern each is read with.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def parse_sale_date(text: Column) -> Column:
    """Date of a raw sale-day text, NULL when the text is not an accepted day.

    Texts are cast, with the year put first where it is last: for each of many
    rows that costs a fraction of reading them by a format.
    """
    day, year = F.substring_index(text, "/", 1), F.substring_index(text, "/", -1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    return (
        F.when(text.rlike(ISO_DATE_SHAPE), text.try_cast("date"))
        .when(text.rlike(DAY_FIRST_SHAPE), F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date"))
    )


#: A time of day that ends a text, and three numbers with one separator, year first or last.
TIME_AT_END = r"[ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"
YEAR_FIRST = r"^([0-9]{4})([-/.])([0-9]{1,2})\2([0-9]{1,2})\z"
YEAR_LAST = r"^([0-9]{1,2})([-/.])([0-9]{1,2})\2([0-9]{4}|[0-9]{2})\z"
#: Spreadsheets count days from the one before 1899-12-31.
SHEET_DAY_ZERO = "1899-12-30"


def recover_date(text: Column) -> Column:
    """The day a text most likely means, in any of the forms that workbooks hold.

    Outer spaces and a time at the end don't matter.  Five digits are a
    spreadsheet's day number.  With the year last the day comes first, unless
    only the other order gives a day that exists; two digits are a year from 2000 on.
    """
    bare = F.regexp_replace(F.trim(text), TIME_AT_END, "")
    part = lambda shape, group: F.regexp_extract(bare, shape, group)
    day_of = lambda *parts: F.concat_ws("-", *parts).try_cast("date")
    last = part(YEAR_LAST, 4)
    year = F.when(F.length(last) == 2, F.concat(F.lit("20"), last)).otherwise(last)
    one, two = part(YEAR_LAST, 1), part(YEAR_LAST, 3)
    return (
        F.when(bare.rlike(r"^[0-9]{5}\z"), F.date_add(F.lit(SHEET_DAY_ZERO).cast("date"), bare.try_cast("int")))
        .when(bare.rlike(YEAR_FIRST), day_of(part(YEAR_FIRST, 1), part(YEAR_FIRST, 3), part(YEAR_FIRST, 4)))
        .when(bare.rlike(YEAR_LAST), F.coalesce(day_of(year, two, one), day_of(year, one, two)))
    )
