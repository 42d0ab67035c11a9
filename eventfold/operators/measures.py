"""A report's measures as expressions."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, DoubleType, StringType

from eventfold.errors import SpecError
from eventfold.functions.casts import cast_or_fail
from eventfold.functions.names import column
from eventfold.plans import ReportPlan


def check_measures(flat: DataFrame, plan: ReportPlan) -> list[DataType]:
    """Refuse unknown columns and aggregates, and arithmetic on text; give the measures' types."""
    if not plan.measures:
        return []
    try:
        inputs = with_inputs(flat.select(*map(column, plan.inputs)), plan)
        results = inputs.groupBy().agg(*build_aggregates(plan)).schema
    except AnalysisException as error:
        raise SpecError(
            f"a measure of {plan.event_name} cannot be computed: {error}"
        ) from error
    for place, measure in enumerate(plan.measures):
        reads_text = isinstance(inputs.schema[input_name(place)].dataType, StringType)
        if reads_text and isinstance(results[place].dataType, DoubleType):
            raise SpecError(
                f"{measure.func} of text in {measure.name}: give it a cast_type"
            )
    return [field.dataType for field in results]


def input_name(place: int) -> str:
    """The column that `with_inputs` adds for the measure in this place."""
    return f"_input_{place}"


def with_inputs(rows: DataFrame, plan: ReportPlan) -> DataFrame:
    """Add what each measure aggregates: its column or expression, cast."""
    inputs = {}
    for place, measure in enumerate(plan.measures):
        value = (
            column(measure.source)
            if measure.source in plan.inputs
            else expr(measure.source)
        )
        if measure.cast_type:
            value = cast_or_fail(value, measure.cast_type)
        inputs[input_name(place)] = value
    return rows.withColumns(inputs)


def build_aggregates(plan: ReportPlan) -> list[Column]:
    """Each measure over its input."""
    return [
        expr(
            f"{measure.func}({'DISTINCT ' if measure.distinct else ''}{input_name(place)})"
        )
        for place, measure in enumerate(plan.measures)
    ]
