"""Sets of numbers and of months as a few spans, whose plain comparisons a Parquet scan can skip row groups by."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.columns import ColumnOrName, all_of, any_of, as_column

Span = tuple[int, int]

MAX_SPANS = 24
# Month numbers beyond any date, for a span without a start or an end.
UNBOUNDED_SPAN: Span = (-(1 << 30), 1 << 30)


def merged(spans: Iterable[Span], most: int | None = None) -> list[Span]:
    """Spans with both ends included, joined where they meet. Beyond `most`, the narrowest gaps are filled in."""
    joined: list[Span] = []
    for first, last in sorted(spans):
        if joined and first <= joined[-1][1] + 1:
            joined[-1] = joined[-1][0], max(joined[-1][1], last)
        else:
            joined.append((first, last))
    if most is None or len(joined) <= most:
        return joined
    widest = sorted(
        range(1, len(joined)), key=lambda after: joined[after - 1][1] - joined[after][0]
    )[: most - 1]
    return [
        (joined[start][0], joined[stop - 1][1])
        for start, stop in pairwise([0, *sorted(widest), len(joined)])
    ]


def month_index(day: ColumnOrName) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def collect_month_spans(ranges: DataFrame, *by: str) -> list[tuple]:
    """The months that ranges from ``first_day`` to ``last_day`` cover: at most one span for each group and month."""
    starting = ranges.groupBy(*by, month_index("first_day")).agg(
        F.max(month_index("last_day"))
    )
    return [tuple(row) for row in starting.collect() if None not in tuple(row)]


@dataclass(frozen=True)
class Months:
    """Some months, and maybe others between them."""

    spans: Sequence[Span]

    @classmethod
    def around(cls, spans: Iterable[Span]) -> Self:
        return cls(merged(spans, MAX_SPANS))

    @classmethod
    def of(cls, rows: DataFrame, day: ColumnOrName) -> Self:
        """The months in which the rows' days lie. Finding them runs a job."""
        return cls.around(
            collect_month_spans(
                rows.withColumns(
                    dict.fromkeys(("first_day", "last_day"), as_column(day))
                )
            )
        )

    def whole_years(self) -> Self:
        return self.around(
            (first - first % 12, last - last % 12 + 11) for first, last in self.spans
        )

    def contains(self, day: ColumnOrName) -> Column:
        day = as_column(day)
        return day.isNotNull() & any_of(
            all_of(_span_predicates(span, day, day)) for span in self.spans
        )

    def overlaps(
        self, start: str = "handover_date", end: str = "return_date"
    ) -> Column:
        """Whether a range of days reaches into the months. One without an end never ends."""
        closed = any_of(
            all_of(_span_predicates(span, F.col(start), F.col(end)))
            for span in self.spans
        )
        until_last = Months([(UNBOUNDED_SPAN[0], last) for _, last in self.spans[-1:]])
        return closed | (F.isnull(end) & until_last.contains(start))


def _span_predicates(span: Span, start: Column, end: Column) -> Iterable[Column]:
    def first_day(month: int) -> Column:
        return F.expr(f"make_date({month // 12}, {month % 12 + 1}, 1)")

    if span[0] > UNBOUNDED_SPAN[0]:
        yield end >= first_day(span[0])
    if span[1] < UNBOUNDED_SPAN[1]:
        yield start < first_day(span[1] + 1)
