"""Source table definitions for the warehouse. All columns are nullable unless noted."""

from cartlake.sources.table import Table

# When a row was ingested into bronze. Never null; jobs use it instead of wall-clock time.
INGESTION_TIME_COLUMN = "ingestion_timestamp"

# The message broker's log. Topic, partition and offset uniquely identify a message.
TOPIC_MESSAGES = Table(
    "topic_messages",
    "bronze",
    """topic string, partition_no bigint, offset_no bigint, message_key string, payload string,
    broker_timestamp timestamp""",
)

USER_EVENTS = Table(
    "bronze_user_events",
    "bronze",
    """event_id string, user_id string, event_type string, product_id string,
    event_timestamp timestamp, event_value double, session_id string,
    ingestion_timestamp timestamp""",
)

WEATHER = Table(
    "bronze_weather_data",
    "bronze",
    """location_id string, weather_condition string, temperature double, wind_speed double,
    data_delay_hours int, observation_time timestamp, ingestion_timestamp timestamp""",
)

# Product catalog records; a new row is appended each time a product is resent.
PRODUCTS = Table(
    "bronze_products",
    "bronze",
    """product_id bigint, title string, price double, category string, rating_score double,
    rating_count int, ingestion_date date, ingestion_timestamp timestamp""",
)

API_LOGS = Table(
    "bronze_api_logs",
    "bronze",
    """log_id string, api_source string, response_time_ms int, success_flag boolean,
    call_timestamp timestamp, ingestion_timestamp timestamp""",
)

# Each edit appends a new row with the same ``post_id``.
USER_POSTS = Table(
    "bronze_user_posts",
    "bronze",
    """post_id bigint, user_id bigint, title string, created_timestamp timestamp,
    ingestion_timestamp timestamp""",
)

# Session reports from the tracker; ``end_time`` is null while a session is open.
USER_SESSIONS = Table(
    "bronze_user_sessions",
    "bronze",
    """session_id string, user_id string, start_time timestamp, end_time timestamp,
    page_views int, source_system string, ingestion_timestamp timestamp""",
)

PRODUCT_METRICS = Table(
    "bronze_product_metrics",
    "bronze",
    """product_id string, metric_name string, metric_value double, recorded_at timestamp,
    source_system string""",
)

# Searches, carts, wish lists, reviews and support contacts; ``behavior_data`` is JSON.
CUSTOMER_BEHAVIOR = Table(
    "bronze_customer_behavior",
    "bronze",
    """customer_id string, behavior_type string, behavior_data string, recorded_at timestamp,
    source_system string""",
)

# CDC feed from the customer database. ``change_seq`` is unique and gives the commit order;
# only the four attributes from ``customer_name`` to ``registration_date`` are nullable.
CUSTOMER_CHANGES = Table(
    "customer_changes",
    "bronze",
    """change_seq bigint, customer_id string, change_type string, customer_name string,
    email string, segment string, registration_date date, changed_at timestamp,
    published_at timestamp""",
)

# Requests to reprocess an event date; ``processed`` is false while a request is pending.
REPLAY_REQUESTS = Table(
    "replay_queue",
    "monitoring",
    """event_date string, trigger_batch_id bigint, trigger_timestamp timestamp, reason string,
    processed boolean""",
)

# One row per data quality check run; ``quality_score`` is true if the check passed.
QUALITY_LINEAGE = Table(
    "quality_lineage",
    "monitoring",
    """checked_at string, dataset string, layer string, operation string, quality_score boolean,
    platform string""",
)

# Bronze tables ingested from broker topics.
STREAMED_TABLES = (USER_EVENTS, WEATHER, PRODUCTS, API_LOGS, USER_POSTS)
BRONZE_TABLES = (*STREAMED_TABLES, USER_SESSIONS, PRODUCT_METRICS, CUSTOMER_BEHAVIOR)
