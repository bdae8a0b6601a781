"""The calendar dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.columns import alias_columns
from forecourt.functions.dates import Period

MONTH_NAMES = (
    "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre"
).split()
DAY_NAMES = "Lunes Martes Miercoles Jueves Viernes Sabado Domingo".split()

# Colombian fixed-date holidays, keyed by (month, day).
FIXED_HOLIDAYS = {
    (1, 1): "Anio Nuevo",
    (5, 1): "Dia del Trabajo",
    (7, 20): "Dia de la Independencia",
    (8, 7): "Batalla de Boyaca",
    (12, 8): "Inmaculada Concepcion",
    (12, 25): "Navidad",
}


def calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Build one row per day in `period`, with Spanish month and day names, ISO weekday and week, and holiday name."""
    offsets = spark.range(0, (period.end - period.start).days + 1, 1, 1)
    days = offsets.select(
        F.date_add(F.lit(period.start), F.col("id").cast("int")).alias("day")
    )
    year = F.year("day")
    month = F.month("day")
    day_of_month = F.dayofmonth("day")
    weekday = F.weekday("day") + 1
    holidays = [
        F.when((month == m) & (day_of_month == d), name)
        for (m, d), name in FIXED_HOLIDAYS.items()
    ]
    return days.select(
        "day",
        *alias_columns(
            day_key=year * 10000 + month * 100 + day_of_month,
            year=year,
            quarter=F.quarter("day"),
            month=month,
            day_of_month=day_of_month,
            weekday=weekday,
            iso_week=F.weekofyear("day"),
            month_name=F.element_at(F.lit(MONTH_NAMES), month),
            day_name=F.element_at(F.lit(DAY_NAMES), weekday),
            is_weekend=weekday >= 6,
            holiday=F.coalesce(*holidays),
        ),
    )


def build_calendar_with_handovers(rentals: DataFrame, period: Period) -> DataFrame:
    """Build the calendar dimension with the number of rental handovers per day."""
    handovers = (
        rentals.filter(period.contains("handover_date"))
        .groupBy(F.col("handover_date").alias("day"))
        .agg(F.count("*").alias("handovers"))
    )
    return (
        calendar(rentals.sparkSession, period)
        .join(handovers, "day", "left")
        .fillna(0, ["handovers"])
    )
