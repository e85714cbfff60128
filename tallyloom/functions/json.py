"""JSON text columns decoded against a declared nested schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The line-item payload of a web order: a JSON array of
# {"product": {"product_name": string, "product_price": double}, "quantity": long}.
LINE_ITEM = T.StructType(
    [
        T.StructField(
            "product",
            T.StructType(
                [
                    T.StructField("product_name", T.StringType()),
                    T.StructField("product_price", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("quantity", T.LongType()),
    ]
)
LINE_ITEMS = T.ArrayType(LINE_ITEM)


def decode_array(text: Column, element_schema: T.DataType) -> tuple[Column, Column]:
    """Decode a JSON array column.

    Returns ``(parsed, valid)``. ``parsed`` is the decoded array (null for null
    text); ``valid`` is false when the text is present but is not one JSON array
    of values matching the schema (cut-off text, anything after the array, single
    quotes, a bare object, scalars). A null text is valid and decodes to null.

    The parser ignores what follows a complete value, so the text is parsed as
    a member of an object, whose closing brace must follow; the array check
    rules out text that adds members of its own.
    """
    member = T.StructType([T.StructField("v", T.ArrayType(element_schema)), T.StructField("broken", T.StringType())])
    options = {"columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false"}
    whole = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), member, options)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    valid = text.isNull() | (F.coalesce(alone, F.lit(False)) & whole["broken"].isNull() & whole["v"].isNotNull())
    return whole["v"], valid


def explode_outer_struct(df: DataFrame, array_col: str, alias: str = "_item") -> DataFrame:
    """One row per array element; a null or empty array keeps one row with a
    null element."""
    return df.select("*", F.explode_outer(array_col).alias(alias)).drop(array_col)
