"""The error catalog, which maps each domain and error type to an error code and message."""

from pyspark.sql import DataFrame

from eventloom.operators.frames import aggregate


def get_active_entries(exceptions: DataFrame) -> DataFrame:
    """Return the manually maintained table's active rows, trimmed and with uppercase domains."""
    return exceptions.filter("is_active = 'Y'").selectExpr(
        "entry_no",
        "upper(nullif(trim(domain_name), '')) AS domain_nm",
        *(
            f"nullif(trim({name}), '') AS {name}"
            for name in ("exception_type", "exception_code", "exception_msg")
        ),
    )


def deduplicate_catalog(exceptions: DataFrame) -> DataFrame:
    """Return the code and message of the latest active entry per domain and error type."""
    valid_entries = get_active_entries(exceptions).dropna(
        subset=["domain_nm", "exception_type"]
    )
    return aggregate(
        valid_entries,
        ["domain_nm", "exception_type"],
        "max_by(exception_code, entry_no) AS exception_code",
        "max_by(exception_msg, entry_no) AS exception_msg",
        "max_by(concat_ws('', exception_code, '~', exception_msg), entry_no) AS code_text",
        "count(*) AS n_entries",
    )
