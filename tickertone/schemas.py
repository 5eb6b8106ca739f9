"""Explicit schemas for every table the library reads.

Timestamps are timezone-naive: each feed uses its own wall-clock time and no conversion is applied.
A *bar* is one price row; a *post* is a tweet or a headline.
"""

STORED_SCHEMAS = {
    "company": "company_id bigint, company_name string, ticker_symbol string, sector string",
    "price": (
        "price_id bigint, company_id bigint, bar_time timestamp_ntz, open_price decimal(12,2), "
        "close_price decimal(12,2), high_price decimal(12,2), low_price decimal(12,2), "
        "dividends decimal(12,2), volume bigint, stock_splits int"
    ),
    "tweet_headline": "tweet_id bigint, company_id bigint, content string, post_time timestamp_ntz",
    "analysis": (
        "analysis_id bigint, tweet_id bigint, sentiment_score double, sentiment_label string"
    ),
}

FEED_SCHEMAS = {
    "raw_bars": (
        "ticker string, fetched_at timestamp_ntz, bar_interval string, row_no int, "
        "datetime_text string, open_price double, close_price double, high_price double, "
        "low_price double, adj_close double, volume bigint"
    ),
    "news_pages": "page_id bigint, ticker string, fetched_at timestamp_ntz, html string",
    "tweet_sheets": (
        "sheet_id bigint, sheet_name string, fetched_at timestamp_ntz, grid array<array<string>>"
    ),
    "company_profiles": "ticker string, fetched_at timestamp_ntz, info_json string",
}

SETTINGS_AND_LOG_SCHEMAS = {
    "watchlist": "ticker string",
    "stop_words": "word string",
    "sentiment_lexicon": (
        "word string, positive_weight int, neutral_weight int, negative_weight int"
    ),
    "load_audit": (
        "batch_id bigint, run_at timestamp_ntz, feed string, attempt int, n_rows bigint, ok boolean"
    ),
    "published_forecasts": (
        "forecast_id bigint, stock string, published_at timestamp_ntz, forecast_date date, "
        "predicted double"
    ),
}

SCHEMAS = STORED_SCHEMAS | FEED_SCHEMAS | SETTINGS_AND_LOG_SCHEMAS

PRIMARY_KEYS = {
    "company": "company_id",
    "price": "price_id",
    "tweet_headline": "tweet_id",
    "analysis": "analysis_id",
}
TIME_COLUMNS = {"price": "bar_time", "tweet_headline": "post_time"}
PRICE_COLUMNS = ("open_price", "close_price", "high_price", "low_price")

# Sheet name and column headers of the tweet spreadsheets.
TWEET_SHEET = "stock_tweets"
TWEET_HEADERS = {
    "date_text": "Date",
    "mock_date_text": "Mock_Date",
    "tweet": "Tweet",
    "stock_name": "Stock Name",
    "company_name": "Company Name",
}

# Column headers of the quote provider's bar files.
BAR_HEADERS = {
    "datetime_text": "Datetime",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}

# Maximum string lengths in the company table, in characters.
MAX_TICKER_LENGTH = 10
MAX_NAME_LENGTH = 255
MAX_SECTOR_LENGTH = 100


def columns(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(", ")]
