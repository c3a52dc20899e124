"""The lender's input tables, each stored as a Parquet file or folder under a common folder."""

from pyspark.sql import DataFrame, SparkSession

from spendrisk.session import set_utc_timezone

SCHEMAS = {
    "card_transactions": """
        id bigint, date string, client_id bigint, amount string, mcc int, merchant_id bigint,
        memo string, loaded_at timestamp""",
    "user_profiles": """
        id bigint, current_age int, yearly_income string, total_debt string,
        per_capita_income string, latitude double, longitude double, city string, state string""",
    "mcc_codes": "code string, description string",
    "score_requests": "request_id bigint, client_id bigint, requested_at timestamp, threshold int",
    "fraud_labels": "txn_id bigint, is_fraud boolean",
    "expert_reviews": """
        review_id bigint, client_id bigint, reviewed_at timestamp, high_risk boolean,
        remark string""",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, treating timezone-naive timestamps as UTC."""
    set_utc_timezone(spark)
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )
