"""Export the full list of operator codes, used to build work lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from vidalens.functions.delimited import SEPARATOR
from vidalens.operators.market import distinct_operator_codes
from vidalens.sinks.named_files import write_single_file

LIST_FILE = "operadoras.csv"


def save_operator_list(beneficiaries: DataFrame, folder: str) -> str:
    """Write the distinct operator codes, ascending and indexed from 0, and return the file path.

    Codes are deduplicated before they reach the single writer task, which assigns the indices.
    """
    codes_df = (
        distinct_operator_codes(beneficiaries)
        .repartition(1)
        .sortWithinPartitions("cd_operadora")
    )
    indexed_df = codes_df.select(
        monotonically_increasing_id().alias(""), "cd_operadora"
    )
    path = f"{folder}/{LIST_FILE}"
    write_single_file(
        indexed_df, path, "csv", sep=SEPARATOR, header=True, emptyValue=""
    )
    return path
