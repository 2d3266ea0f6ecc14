"""Decision tables for business rules, where the first matching rule applies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from closeout.functions.sql_text import text

OTHERWISE = "true"

Rule = tuple[str | None, ...]


class DecisionTable:
    """Ordered rules, each a SQL condition followed by one string (or None) per output column."""

    def __init__(self, outputs: list[str], *rules: Rule):
        for rule in rules:
            if len(rule) != len(outputs) + 1:
                raise ValueError(
                    f"Rule {rule} needs a condition and a value for each of {outputs}"
                )
        self.outputs = outputs
        self.rules = rules

    def values(self, output_col: str) -> list[str | None]:
        """Return each rule's value for an output column, in rule order."""
        position = self.outputs.index(output_col) + 1
        return [rule[position] for rule in self.rules]

    def preceded_by(self, *rules: Rule) -> "DecisionTable":
        """Return a new table with ``rules`` prepended so they take precedence."""
        return DecisionTable(self.outputs, *rules, *self.rules)

    def label(self, df: DataFrame) -> DataFrame:
        """Add the output columns. They are null where no rule matches."""
        return df.withColumns(
            {output_col: expr(self._case(output_col)) for output_col in self.outputs}
        )

    def _case(self, output_col: str) -> str:
        branches = (
            f"WHEN {rule[0]} THEN {text(value)}"
            for rule, value in zip(self.rules, self.values(output_col))
        )
        return f"CASE {' '.join(branches)} END"
