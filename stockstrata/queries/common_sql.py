"""CTEs and SQL expressions shared by the reference queries."""

STOCK_STATUS = (
    "CASE WHEN stock < 10 THEN 'Low' WHEN stock > 100 THEN 'Over' ELSE 'Normal' END"
)
LOW_STOCK_LEVEL = (
    "CASE WHEN stock = 0 THEN 'Critical' WHEN stock <= 3 THEN 'High' ELSE 'Medium' END"
)
LOW_STOCK_REORDER_QTY = (
    "CASE WHEN stock = 0 THEN 100 WHEN stock <= 3 THEN 75 ELSE 50 END"
)
OVER_STOCK_LEVEL = "CASE WHEN stock > 200 THEN 'Critical' WHEN stock > 150 THEN 'High' ELSE 'Medium' END"
ALERT_COLUMNS = f"""
    CASE WHEN stock < 10 THEN {LOW_STOCK_LEVEL} WHEN stock > 100 THEN {OVER_STOCK_LEVEL} END AS alert_level,
    CASE WHEN stock < 10 THEN {LOW_STOCK_REORDER_QTY} WHEN stock > 100 THEN 0 END AS reorder_qty"""
ALERT_COUNTS = """
    count(*) FILTER (stock < 10) AS low_stock_count, count(*) FILTER (stock > 100) AS over_stock_count"""
NEWEST_FIRST = "ingestion_time DESC, source_file DESC, entry_no DESC"
STORED_NEWEST_FIRST = "ingestion_time DESC NULLS LAST, source_file DESC NULLS LAST, stock DESC, price DESC"
EXPORT_TIME = r"""try_strptime(
    regexp_extract(source_file, 'inventory_(\d{4}(_\d\d){5})\.json$', 1), '%Y_%m_%d_%H_%M_%S')"""

FILLED_CTE = """filled AS (
    SELECT * REPLACE (coalesce(title, 'Unknown') AS title, coalesce(category, 'Uncategorized') AS category,
                      coalesce(brand, 'Unknown') AS brand, coalesce(price, 0) AS price,
                      coalesce(stock, 0) AS stock)
    FROM product_snapshots WHERE product_id IS NOT NULL)"""

LATEST_CTE = f"""{FILLED_CTE}, latest AS (
    SELECT * FROM filled QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {NEWEST_FIRST}) = 1)"""

STATES_CTE = f"""{FILLED_CTE}, states AS (
    SELECT * FROM filled
    QUALIFY row_number() OVER (PARTITION BY product_id, ingestion_time ORDER BY {NEWEST_FIRST}) = 1)"""

STORED_CTE = f"""stored AS (
    SELECT * FROM stored_inventory
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {STORED_NEWEST_FIRST}) = 1)"""

CLOSINGS_CTE = f"""closings AS (
    SELECT *, lag(stock) OVER days - stock AS decrease, stock_date - lag(stock_date) OVER days AS gap_days
    FROM (SELECT product_id, ingestion_time::DATE AS stock_date, stock
          FROM product_snapshots WHERE product_id IS NOT NULL AND stock IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY product_id, stock_date ORDER BY {NEWEST_FIRST}) = 1)
    WINDOW days AS (PARTITION BY product_id ORDER BY stock_date))"""

CALENDAR_CTE = """calendar AS (
    SELECT unnest(generate_series(min(ingestion_time)::DATE, max(ingestion_time)::DATE, INTERVAL 1 DAY))::DATE
           AS stock_date
    FROM product_snapshots)"""

WRITES_CTE = """writes AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document,
           modified_time = max(modified_time) OVER (PARTITION BY source_file) AS is_latest,
           modified_time = min(modified_time) OVER (PARTITION BY source_file) AS is_first
    FROM (SELECT DISTINCT * FROM landed_files))"""

ELEMENTS_CTE = f"""{WRITES_CTE}, elements AS (
    SELECT source_file, modified_time, is_latest, is_first,
           unnest(range(len(products))) AS entry_no, unnest(products) AS element
    FROM (SELECT *, document -> '$.products[*]' AS products
          FROM writes WHERE json_type(document, '$.products') = 'ARRAY'))"""

DECIMAL_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"


def as_double(expr: str) -> str:
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, {DECIMAL_PATTERN}) AND isfinite({cast_expr}) THEN {cast_expr} END"


def as_bigint(expr: str) -> str:
    cast_expr = f"try_cast(trunc(try_cast({expr} AS DECIMAL(38, 18))) AS BIGINT)"
    return (
        f"CASE WHEN regexp_full_match({expr}, {DECIMAL_PATTERN}) THEN {cast_expr} END"
    )


PARSED_CTE = f"""{ELEMENTS_CTE}, parsed AS (
    SELECT * EXCLUDE (element), {as_bigint("element ->> '$.id'")} AS product_id,
           element ->> '$.title' AS title, element ->> '$.category' AS category, element ->> '$.brand' AS brand,
           {as_double("element ->> '$.price'")} AS price, {as_bigint("element ->> '$.stock'")} AS stock,
           {as_double("element ->> '$.discountPercentage'")} AS discount_percentage,
           {as_double("element ->> '$.rating'")} AS rating, {as_bigint("element ->> '$.weight'")} AS weight,
           {as_bigint("element ->> '$.minimumOrderQuantity'")} AS minimum_order_quantity
    FROM elements)"""

LOG_ENTRIES_CTE = r"""fields AS (
    SELECT *, regexp_extract(
        line_text, '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) \| (.*?) \| (.*?) \| (.*)$',
        ['time', 'logger', 'level', 'message']) AS field
    FROM (SELECT DISTINCT * FROM log_lines)),
lines AS (
    SELECT log_file, line_no, try_strptime(field.time, '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
           field.logger AS logger, field.level AS log_level, field.message AS message, line_text
    FROM fields),
entries AS (SELECT * EXCLUDE (line_text) FROM lines WHERE logged_at IS NOT NULL)"""
