"""DataFrame operators that wrap MLlib's vector stages."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from broadsheet.functions.numbers import is_finite
from broadsheet.functions.sql import quoted
from broadsheet.functions.vectors import declared_width, width_metadata


def to_finite_vectors(
    frame: DataFrame, array_column: str, output: str = "features"
) -> DataFrame:
    """Add dense vectors built from arrays, dropping rows with a null or non-finite element."""
    array_sql = quoted(array_column)
    valid_df = frame.filter(
        f"forall({array_sql}, x -> x IS NOT NULL AND {is_finite('x')})"
    )
    return valid_df.withColumn(
        output, array_to_vector(expr(f"CAST({array_sql} AS ARRAY<DOUBLE>)"))
    )


def normalize(frame: DataFrame, column: str, output: str, p: float = 2.0) -> DataFrame:
    """Scale each row's vector to unit p-norm. An all-zero vector stays zero."""
    return Normalizer(inputCol=column, outputCol=output, p=p).transform(frame)


def assemble(
    frame: DataFrame, columns: Sequence[str], output: str = "features"
) -> DataFrame:
    """Concatenate numeric and vector columns into one vector, sparse when that is more compact."""
    # VectorAssembler adds per-slot metadata, which would grow the schema with the vocabulary.
    # It builds vectors from their actual lengths, so each input can be declared as a single slot.
    inputs, widths = {}, []
    for i, name in enumerate(columns):
        is_vector = isinstance(frame.schema[name].dataType, VectorUDT)
        metadata = width_metadata(1) if is_vector else {}
        inputs[f"_part_{i}"] = expr(quoted(name)).alias(f"_part_{i}", metadata=metadata)
        widths.append(declared_width(frame, name) if is_vector else 1)
    assembler = VectorAssembler(inputCols=list(inputs), outputCol=output)
    assembled = assembler.transform(frame.select("*", *inputs.values())).drop(*inputs)
    metadata = {"ml_attr": {}} if None in widths else width_metadata(sum(widths))
    return assembled.withMetadata(output, metadata)


def fit_transform(
    frame: DataFrame, stages: Sequence[Estimator | Transformer]
) -> DataFrame:
    """Fit a pipeline of ML stages on a DataFrame and transform the same DataFrame."""
    return Pipeline(stages=list(stages)).fit(frame).transform(frame)
