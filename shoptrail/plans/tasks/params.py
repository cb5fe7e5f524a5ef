"""Parsing and validating the JSON parameters of tasks."""

import re
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.json_text import parse_object
from shoptrail.functions.numbers import parse_integer
from shoptrail.sources.tables import read_table

# Maps the keys of a task's JSON object to column names.
PARAMETERS = {
    "startDate": "start_date",
    "endDate": "end_date",
    "startAge": "start_age",
    "endAge": "end_age",
    "professionals": "professionals",
    "cities": "cities",
    "sex": "sex",
    "keywords": "keywords",
    "categoryIds": "category_ids",
}


@dataclass(frozen=True)
class Task:
    """A runnable task. Each filter method returns a SQL predicate, which is `true` if the filter is not set."""

    task_id: int
    start_date: str | None = None
    end_date: str | None = None
    start_age: int | None = None
    end_age: int | None = None
    professionals: str | None = None
    cities: str | None = None
    sex: str | None = None
    keywords: str | None = None
    category_ids: str | None = None

    @classmethod
    def from_row(cls, row: Row) -> "Task":
        return cls(**{field.name: row[field.name] for field in fields(cls)})

    def date_filter(self) -> str:
        """Return the date predicate for actions. Dates are compared as strings to allow predicate pushdown."""
        bounds = [(">=", self.start_date), ("<=", self.end_date)]
        return (
            " and ".join(
                f"date {op} {_to_sql_literal(date)}"
                for op, date in bounds
                if date is not None
            )
            or "true"
        )

    def keyword_filter(self) -> str:
        """Return the keyword predicate for actions. A session matches if any of its actions does."""
        return _comma_list_predicate("search_keyword", self.keywords)

    def category_filter(self) -> str:
        """Return the category predicate for actions. Only canonical decimal ids match, so ' 7' and '07' do not."""
        if self.category_ids is None:
            return "true"
        entries = self.category_ids.split(",")
        return _in_predicate(
            "click_category_id",
            [entry for entry in entries if entry == str(parse_id(entry) or 0)],
        )

    def age_filter(self) -> str:
        """Return the age predicate for users. It applies only if both bounds are set, and null ages pass."""
        if self.start_age is None or self.end_age is None:
            return "true"
        return f"(age is null or age between {self.start_age:d} and {self.end_age:d})"

    def professional_filter(self) -> str:
        return _comma_list_predicate("professional", self.professionals)

    def city_filter(self) -> str:
        return _comma_list_predicate("city", self.cities)

    def sex_filter(self) -> str:
        return "true" if self.sex is None else f"sex = {_to_sql_literal(self.sex)}"


def parse_id(raw_id: str | int | None) -> int | None:
    """Parse a command-line argument or list entry as a 64-bit integer, returning None if it is invalid."""
    match = re.fullmatch(r" *([+-]?)0*([0-9]{1,19}) *", str(raw_id))
    parsed_id = int(match[1] + match[2]) if match else None
    return parsed_id if match and -(2**63) <= parsed_id < 2**63 else None


def parse_tasks(tasks: DataFrame) -> DataFrame:
    """Parse task parameters into typed columns. `reason` holds the validation error, or null for a runnable task."""
    raw_params = tasks.withColumn(
        "object", parse_object(F.col("task_param"), PARAMETERS, single_quotes=True)
    ).selectExpr(
        "task_id",
        "task_name",
        "case when task_param is null then 'no parameters' when object is null then 'not a JSON object' end as reason",
        *[
            f"nullif(object.{key}, '') as {column}"
            for key, column in PARAMETERS.items()
        ],
    )
    has_age_range = F.expr("start_age is not null and end_age is not null")
    ages = {
        name: F.when(has_age_range, parse_integer(F.col(name), "int"))
        for name in ("start_age", "end_age")
    }
    invalid_age = has_age_range & (
        ages["start_age"].isNull() | ages["end_age"].isNull()
    )
    validated = raw_params.withColumns(
        {
            **ages,
            "reason": F.coalesce("reason", F.when(invalid_age, "an age is no integer")),
        }
    )
    return validated.selectExpr(
        "task_id",
        "task_name",
        "reason is null as runnable",
        *[
            f"if(reason is null, {column}, null) as {column}"
            for column in PARAMETERS.values()
        ],
        "reason",
    )


def task_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's filter parameters and whether it is runnable.

    A task is not runnable if its parameters are not a JSON object, or if it sets both age bounds and
    either is not an integer. Missing, null and empty values all mean that a filter is not set.
    """
    return parse_tasks(read_table(spark, data_dir, "analysis_task")).drop("reason")


def _comma_list_predicate(column: str, comma_list: str | None) -> str:
    if comma_list is None:
        return "true"
    return _in_predicate(
        column, [_to_sql_literal(entry) for entry in comma_list.split(",") if entry]
    )


def _in_predicate(column: str, literals: list[str]) -> str:
    return f"{column} in ({', '.join(literals)})" if literals else "false"


def _to_sql_literal(text: str) -> str:
    """Convert user-supplied text to a SQL literal, hex-encoded to prevent SQL injection."""
    return f"string(x'{text.encode().hex()}')"
