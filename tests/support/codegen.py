"""Measure the size of the code that Spark generates for a query."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame

from tests.support.settings import override_spark_conf

# Methods with more bytecode than this are interpreted by the JVM rather than JIT-compiled.
JIT_METHOD_LIMIT_BYTES = 8000


def max_method_code_size(df: DataFrame) -> int:
    with override_spark_conf(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        with redirect_stdout(io.StringIO()) as explain_output:
            df.select("*").explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain_output.getvalue()))
    )
