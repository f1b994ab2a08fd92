"""Record validation against per-row rules, which are stored as data and grouped into quality gates.

Each rule is a struct naming a ``field`` and a ``gate``. The field's lowercased text must be non-empty and satisfy
every non-null constraint: it must be one of the ``allowed`` values, be a number of at least ``minimum``, and
fully match the regular expression ``pattern``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    col,
    concat,
    lit,
    lower,
    regexp_like,
    sort_array,
    when,
)

from plumbline.functions.logic import is_not_true, first_matching_label, bind_value
from plumbline.functions.parsing import prevent_pushdown, parse_number


def _violates_rule(rule: Column, text: Column) -> Column:
    anchored_pattern = concat(lit(r"\A(?:"), rule["pattern"], lit(r")\z"))
    return is_not_true(
        (text != "")
        & (rule["allowed"].isNull() | array_contains(rule["allowed"], text))
        & (rule["minimum"].isNull() | (parse_number(text) >= rule["minimum"]))
        & (rule["pattern"].isNull() | regexp_like(text, anchored_pattern))
    )


def validate_contract(
    df: DataFrame,
    gates: Sequence[str],
    rules: Column,
    get_field_text: Callable[[Column], Column],
) -> DataFrame:
    """Validate each row against ``gates`` in order, adding ``rejected_by`` and ``broken_fields``.

    ``rules`` is the row's array of rules, if any, and ``get_field_text`` returns the value a rule applies to.
    ``broken_fields`` is a sorted, comma-separated list of the invalid fields in the first failing gate. Both new
    columns are null for valid rows.
    """

    def is_violated(rule: Column) -> Column:
        return rule["field"].isNotNull() & bind_value(
            lower(get_field_text(rule)), lambda text: _violates_rule(rule, text)
        )

    violations = col("_broken")
    failed_gate = col("rejected_by")
    failed_fields = array_distinct(
        F.filter(violations, lambda rule: rule["gate"] == failed_gate)["field"]
    )
    return (
        df.withColumn("_broken", prevent_pushdown(F.filter(rules, is_violated)))
        .withColumn(
            "rejected_by",
            first_matching_label(
                {name: array_contains(violations["gate"], name) for name in gates}
            ),
        )
        .withColumn(
            "broken_fields",
            when(failed_gate.isNotNull(), array_join(sort_array(failed_fields), ",")),
        )
        .drop("_broken")
    )
