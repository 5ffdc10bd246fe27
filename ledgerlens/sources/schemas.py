"""Declared schemas of the input tables. Reads never infer types."""

from pyspark.sql import types as T

MONEY_IN = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


GL_POSTINGS = _schema(
    ("entry_id", T.LongType()), ("company", T.StringType()), ("account", T.StringType()),
    ("posting_date", T.DateType()), ("debit", MONEY_IN), ("credit", MONEY_IN),
    ("voucher_type", T.StringType()), ("voucher_no", T.StringType()),
    ("party_type", T.StringType()), ("party", T.StringType()),
    ("cost_center", T.StringType()), ("project", T.StringType()),
    ("finance_book", T.StringType()), ("branch", T.StringType()),
    ("is_cancelled", T.BooleanType()), ("remarks", T.StringType()),
    ("created_at", T.TimestampNTZType()), ("modified", T.TimestampNTZType()),
)

CHART_ACCOUNTS = _schema(
    ("account", T.StringType()), ("company", T.StringType()), ("account_name", T.StringType()),
    ("account_number", T.StringType()), ("parent_account", T.StringType()),
    ("root_type", T.StringType()), ("report_type", T.StringType()),
    ("account_type", T.StringType()), ("is_group", T.BooleanType()),
    ("schedule", T.StringType()), ("account_currency", T.StringType()),
    ("disabled", T.BooleanType()), ("modified", T.TimestampNTZType()),
)

COMPANIES = _schema(
    ("company", T.StringType()), ("abbr", T.StringType()), ("parent_company", T.StringType()),
    ("is_group", T.BooleanType()), ("default_currency", T.StringType()),
    ("default_finance_book", T.StringType()), ("country", T.StringType()),
    ("tax_id", T.StringType()), ("created_at", T.TimestampNTZType()),
)

FISCAL_YEARS = _schema(
    ("fiscal_year", T.StringType()), ("company", T.StringType()),
    ("year_start_date", T.DateType()), ("year_end_date", T.DateType()),
    ("is_short_year", T.BooleanType()), ("disabled", T.BooleanType()),
)

EXCHANGE_RATES = _schema(
    ("rate_id", T.StringType()), ("rate_date", T.DateType()),
    ("from_currency", T.StringType()), ("to_currency", T.StringType()),
    ("exchange_rate", T.DecimalType(18, 6)), ("for_buying", T.BooleanType()),
    ("for_selling", T.BooleanType()),
)

ACCOUNT_EDITS = _schema(
    ("edit_id", T.LongType()), ("account", T.StringType()), ("company", T.StringType()),
    ("field", T.StringType()), ("old_value", T.StringType()), ("new_value", T.StringType()),
    ("changed_by", T.StringType()), ("changed_at", T.TimestampNTZType()),
    ("received_at", T.TimestampNTZType()),
)

REPORT_REQUESTS = _schema(
    ("request_id", T.LongType()), ("report", T.StringType()), ("company", T.StringType()),
    ("filter_based_on", T.StringType()), ("from_fiscal_year", T.StringType()),
    ("to_fiscal_year", T.StringType()), ("period_start_date", T.DateType()),
    ("period_end_date", T.DateType()), ("periodicity", T.StringType()),
    ("presentation_currency", T.StringType()), ("accumulated_values", T.BooleanType()),
    ("include_default_book_entries", T.BooleanType()), ("finance_book", T.StringType()),
    ("cost_center", T.ArrayType(T.StringType())), ("project", T.ArrayType(T.StringType())),
    ("level", T.StringType()), ("selected_view", T.StringType()),
    ("requested_by", T.StringType()), ("requested_at", T.TimestampNTZType()),
)

TABLE_SCHEMAS = {
    "gl_postings": GL_POSTINGS,
    "chart_accounts": CHART_ACCOUNTS,
    "companies": COMPANIES,
    "fiscal_years": FISCAL_YEARS,
    "exchange_rates": EXCHANGE_RATES,
    "account_edits": ACCOUNT_EDITS,
    "report_requests": REPORT_REQUESTS,
}
