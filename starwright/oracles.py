"""Independent DuckDB SQL statements of what the jobs compute, used as test oracles.

Each constant is plain SQL over views named after the tables (feed_lines,
dim_products, dim_customers, dim_geography, fact_sales).  They restate the rules
in a second dialect and a second engine; tests compare each job with its statement.
Jobs whose result depends on generated keys, written files or random draws have none.
"""

from __future__ import annotations

# Typing of one landed line, and its acceptance, as a reusable CTE.
_TRIMMED_SALES = r"regexp_replace(Sales, '^\s+|\s+$', '', 'g')"
_TYPED = rf"""
typed AS (
    SELECT
        CASE WHEN regexp_full_match(Row_ID, '[0-9]+') THEN TRY_CAST(Row_ID AS BIGINT) END AS Row_ID,
        NULLIF(OrderID, '') AS OrderID,
        CASE WHEN regexp_full_match(OrderDate, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
             THEN CAST(try_strptime(OrderDate, '%d/%m/%Y') AS DATE) END AS OrderDate,
        CASE WHEN regexp_full_match(ShipDate, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
             THEN CAST(try_strptime(ShipDate, '%d/%m/%Y') AS DATE) END AS ShipDate,
        NULLIF(ShipMode, '') AS ShipMode,
        NULLIF(CustomerID, '') AS CustomerID,
        NULLIF(CustomerName, '') AS CustomerName,
        NULLIF(Segment, '') AS Segment,
        NULLIF(Country, '') AS Country,
        NULLIF(City, '') AS City,
        NULLIF(State, '') AS State,
        CASE WHEN PostalCode IS NULL OR PostalCode IN ('', 'nan') THEN NULL
             ELSE regexp_replace(PostalCode, '\.0$', '') END AS PostalCode,
        NULLIF(Region, '') AS Region,
        NULLIF(ProductID, '') AS ProductID,
        NULLIF(Category, '') AS Category,
        NULLIF(SubCategory, '') AS SubCategory,
        NULLIF(ProductName, '') AS ProductName,
        CASE WHEN regexp_full_match({_TRIMMED_SALES}, '-?[0-9]+(\.[0-9]+)?')
             THEN TRY_CAST({_TRIMMED_SALES} AS DECIMAL(18, 4)) END AS Sales,
        file_name, line_no,
        ShipDate AS raw_ship_date
    FROM feed_lines
),
accepted AS (
    SELECT * FROM typed
    WHERE Row_ID IS NOT NULL AND OrderID IS NOT NULL AND OrderDate IS NOT NULL
      AND ShipMode IS NOT NULL AND CustomerID IS NOT NULL AND CustomerName IS NOT NULL
      AND Segment IS NOT NULL AND Country IS NOT NULL AND City IS NOT NULL AND State IS NOT NULL
      AND Region IS NOT NULL AND ProductID IS NOT NULL AND Category IS NOT NULL
      AND ProductName IS NOT NULL AND Sales IS NOT NULL
      AND (raw_ship_date IS NULL OR raw_ship_date = '' OR ShipDate IS NOT NULL)
)"""

_MASTER_COLS = """Row_ID, OrderID, OrderDate, ShipDate, ShipMode, CustomerID, CustomerName, Segment,
    Country, City, State, PostalCode, Region, ProductID, Category, SubCategory, ProductName, Sales"""


def _master(where: str = "TRUE", last: bool = True) -> str:
    direction = "DESC" if last else "ASC"
    return f"""{_TYPED},
master_ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Row_ID
                                 ORDER BY file_name {direction}, line_no {direction}) AS rn
    FROM accepted WHERE {where}
),
master AS (SELECT * FROM master_ranked WHERE rn = 1)"""


_YEARLY = "NOT contains(file_name, 'train')"

TYPE_FEED_SQL = f"""WITH {_TYPED}
SELECT {_MASTER_COLS}, file_name, line_no FROM typed"""

REPLACE_BY_KEY_SQL = f"""WITH {_master()}
SELECT {_MASTER_COLS} FROM master"""

INSERT_IF_ABSENT_SQL = f"""WITH {_master(_YEARLY, last=False)}
SELECT {_MASTER_COLS} FROM master"""

QUARANTINE_FEED_LINES_SQL = f"""WITH {_TYPED},
lines AS (SELECT DISTINCT ON (f.file_name, f.line_no) f.*, t.Row_ID AS typed_id, t.OrderDate AS od,
                 t.ShipDate AS sd, t.Sales AS amount
          FROM feed_lines f JOIN typed t USING (file_name, line_no)),
reasons AS (
    SELECT file_name, line_no, Row_ID, list_sort(list_filter([
        CASE WHEN typed_id IS NULL THEN 'row_id' END,
        CASE WHEN OrderID IS NULL OR OrderID = '' THEN 'missing:OrderID' END,
        CASE WHEN OrderDate IS NULL OR OrderDate = '' THEN 'missing:OrderDate' END,
        CASE WHEN ShipMode IS NULL OR ShipMode = '' THEN 'missing:ShipMode' END,
        CASE WHEN CustomerID IS NULL OR CustomerID = '' THEN 'missing:CustomerID' END,
        CASE WHEN CustomerName IS NULL OR CustomerName = '' THEN 'missing:CustomerName' END,
        CASE WHEN Segment IS NULL OR Segment = '' THEN 'missing:Segment' END,
        CASE WHEN Country IS NULL OR Country = '' THEN 'missing:Country' END,
        CASE WHEN City IS NULL OR City = '' THEN 'missing:City' END,
        CASE WHEN State IS NULL OR State = '' THEN 'missing:State' END,
        CASE WHEN Region IS NULL OR Region = '' THEN 'missing:Region' END,
        CASE WHEN ProductID IS NULL OR ProductID = '' THEN 'missing:ProductID' END,
        CASE WHEN Category IS NULL OR Category = '' THEN 'missing:Category' END,
        CASE WHEN ProductName IS NULL OR ProductName = '' THEN 'missing:ProductName' END,
        CASE WHEN Sales IS NULL OR Sales = '' THEN 'missing:Sales' END,
        CASE WHEN OrderDate <> '' AND od IS NULL THEN 'order_date' END,
        CASE WHEN ShipDate <> '' AND sd IS NULL THEN 'ship_date' END,
        CASE WHEN Sales <> '' AND amount IS NULL THEN 'sales' END
    ], lambda x: x IS NOT NULL)) AS reasons
    FROM lines
)
SELECT file_name, line_no, Row_ID, reasons FROM reasons WHERE len(reasons) > 0"""

UPSERT_STAGING_SQL = """SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY Row_ID ORDER BY file_name DESC, line_no DESC) AS rn
    FROM feed_lines) WHERE rn = 1"""

UNION_HISTORY_SQL = """SELECT CASE WHEN regexp_full_match(Row_ID, '[0-9]+') THEN TRY_CAST(Row_ID AS BIGINT) END AS Row_ID,
    OrderID, OrderDate, ShipDate, ShipMode, CustomerID, CustomerName, Segment, Country, City, State,
    PostalCode, Region, ProductID, Category, SubCategory, ProductName, Sales, file_name, line_no
FROM feed_lines"""

RETYPE_COLUMNS_SQL = r"""SELECT GeoKey,
    CASE WHEN regexp_full_match(PostalCode, '[0-9]+(\.0)?')
         THEN TRY_CAST(regexp_replace(PostalCode, '\.0$', '') AS BIGINT) END AS PostalCode,
    City, State, Country, Region
FROM dim_geography"""

SCAN_BATCHES_SQL = f"""SELECT file_name, CAST(ROW_NUMBER() OVER (ORDER BY file_name) AS INTEGER) AS batch,
    COUNT(*) AS lines, MAX(line_no) AS max_line_no
FROM feed_lines WHERE {_YEARLY} GROUP BY file_name"""

_BAD_DATES = """SELECT 'OrderDate' AS column_name, OrderDate AS value, file_name, line_no, Row_ID FROM feed_lines
    WHERE OrderDate <> '' AND NOT (regexp_full_match(OrderDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                                   AND try_strptime(OrderDate, '%d/%m/%Y') IS NOT NULL)
    UNION ALL
    SELECT 'ShipDate', ShipDate, file_name, line_no, Row_ID FROM feed_lines
    WHERE ShipDate <> '' AND NOT (regexp_full_match(ShipDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                                  AND try_strptime(ShipDate, '%d/%m/%Y') IS NOT NULL)"""

_BAD_NUMBERS = rf"""SELECT 'Sales' AS column_name, Sales AS value, file_name, line_no, Row_ID FROM feed_lines
    WHERE Sales <> '' AND NOT regexp_full_match({_TRIMMED_SALES}, '-?[0-9]{{1,14}}(\.[0-9]+)?')"""

CHECK_DATES_SQL = f"""SELECT column_name, value, COUNT(*) AS lines FROM ({_BAD_DATES}) GROUP BY ALL"""

CHECK_NUMBERS_SQL = f"""SELECT column_name, value, COUNT(*) AS lines FROM ({_BAD_NUMBERS}) GROUP BY ALL"""

LOCATE_VALUE_SQL = f"""SELECT column_name, value,
    arg_min(file_name, (file_name, line_no)) AS first_file_name,
    arg_min(line_no, (file_name, line_no)) AS first_line_no,
    arg_min(Row_ID, (file_name, line_no)) AS first_row_id
FROM ({_BAD_DATES} UNION ALL {_BAD_NUMBERS}) GROUP BY column_name, value"""

_FEED_COLUMN_LIST = ["Row_ID", "OrderID", "OrderDate", "ShipDate", "ShipMode", "CustomerID",
                     "CustomerName", "Segment", "Country", "City", "State", "PostalCode", "Region",
                     "ProductID", "Category", "SubCategory", "ProductName", "Sales"]

CHECK_BLANKS_SQL = " UNION ALL ".join(
    [f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS blanks, "
     f"COUNT(*) FILTER (WHERE {c} IS NULL OR {c} = '') = 0 AS passed FROM feed_lines"
     for c in _FEED_COLUMN_LIST]
    + ["SELECT 'file_name', COUNT(*) FILTER (WHERE file_name IS NULL OR file_name = ''), "
       "COUNT(*) FILTER (WHERE file_name IS NULL OR file_name = '') = 0 FROM feed_lines",
       "SELECT 'line_no', COUNT(*) FILTER (WHERE line_no IS NULL), "
       "COUNT(*) FILTER (WHERE line_no IS NULL) = 0 FROM feed_lines"])

_REQUIRED = ["OrderID", "OrderDate", "ShipMode", "CustomerID", "CustomerName", "Segment", "Country",
             "City", "State", "Region", "ProductID", "Category", "ProductName", "Sales"]

CHECK_REQUIRED_SQL = f"""SELECT * FROM (
    SELECT DISTINCT ON (file_name, line_no) file_name, line_no, Row_ID,
        list_filter([{', '.join(f"CASE WHEN {c} IS NULL OR {c} = '' THEN '{c}' END" for c in _REQUIRED)}],
                    lambda x: x IS NOT NULL) AS columns
    FROM feed_lines) WHERE len(columns) > 0"""


def _dup(table: str, cols: list[str]) -> str:
    texts = [f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f')" if c in ("StartDate",) else f"CAST({c} AS VARCHAR)"
             for c in cols]
    return (f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_name, "
            f"concat_ws('|', {', '.join(texts)}) AS key_value, COUNT(*) AS rows FROM {table} "
            f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)} "
            f"GROUP BY {', '.join(cols)} HAVING COUNT(*) > 1")


CHECK_UNIQUE_SQL = " UNION ALL ".join([
    _dup("dim_products", ["ProductKey"]), _dup("dim_products", ["ProductID"]),
    _dup("dim_customers", ["CustomerKey"]), _dup("dim_customers", ["CustomerID", "StartDate"]),
    _dup("dim_geography", ["GeoKey"]),
    _dup("dim_geography", ["PostalCode", "City", "State", "Country"]),
    _dup("fact_sales", ["Row_ID"]),
])


def _refs(key: str, dim: str) -> str:
    return (f"SELECT '{key}' AS key_name, "
            f"COUNT(*) FILTER (WHERE f.{key} IS NULL) AS null_keys, "
            f"COUNT(*) FILTER (WHERE f.{key} IS NOT NULL AND f.{key} NOT IN (SELECT {key} FROM {dim} "
            f"WHERE {key} IS NOT NULL)) AS orphan_rows, "
            f"COUNT(DISTINCT f.{key}) FILTER (WHERE f.{key} NOT IN (SELECT {key} FROM {dim} "
            f"WHERE {key} IS NOT NULL)) AS orphan_keys FROM fact_sales f")


CHECK_REFERENCES_SQL = " UNION ALL ".join([
    _refs("ProductKey", "dim_products"), _refs("CustomerKey", "dim_customers"),
    _refs("GeoKey", "dim_geography")])

LOAD_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}"
    for t in ["feed_lines", "dim_products", "dim_customers", "dim_geography", "fact_sales"])

CUSTOMER_HISTORY_AUDIT_SQL = """WITH v AS (
    SELECT CustomerID, CustomerKey, StartDate, EndDate, coalesce(IsCurrent, false) AS cur,
           coalesce(EndDate, TIMESTAMP '9999-12-31 23:59:59.999999') AS end_inf
    FROM dim_customers
),
pairs AS (
    SELECT a.CustomerID FROM v a JOIN v b
      ON a.CustomerID = b.CustomerID AND a.CustomerKey < b.CustomerKey
     AND a.StartDate < b.end_inf AND b.StartDate < a.end_inf
     AND a.StartDate < a.end_inf AND b.StartDate < b.end_inf
),
ordered AS (
    SELECT *, LEAD(StartDate) OVER (PARTITION BY CustomerID
                                    ORDER BY StartDate, EndDate NULLS LAST, CustomerKey) AS next_start
    FROM v
),
per_customer AS (
    SELECT CustomerID, COUNT(*) AS versions,
           COUNT(*) FILTER (WHERE cur) AS n_current,
           bool_or((cur AND EndDate IS NOT NULL) OR (NOT cur AND EndDate IS NULL)) AS mismatch,
           bool_or(EndDate IS NOT NULL AND EndDate <= StartDate) AS backwards,
           bool_or(next_start IS NOT NULL AND EndDate IS DISTINCT FROM next_start) AS gap
    FROM ordered GROUP BY CustomerID
)
SELECT CustomerID, problem, versions FROM (
    SELECT CustomerID, versions, 'several_current' AS problem FROM per_customer WHERE n_current > 1
    UNION ALL SELECT CustomerID, versions, 'no_current' FROM per_customer WHERE n_current = 0
    UNION ALL SELECT CustomerID, versions, 'flag_mismatch' FROM per_customer WHERE mismatch
    UNION ALL SELECT CustomerID, versions, 'end_before_start' FROM per_customer WHERE backwards
    UNION ALL SELECT CustomerID, versions, 'overlap' FROM per_customer
              WHERE CustomerID IN (SELECT CustomerID FROM pairs)
    UNION ALL SELECT CustomerID, versions, 'gap' FROM per_customer WHERE gap
)"""

HIGH_WATER_MARKS_SQL = """SELECT
    coalesce(MAX(year(CASE WHEN regexp_full_match(OrderDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                            THEN CAST(try_strptime(OrderDate, '%d/%m/%Y') AS DATE) END)), 0) AS max_year,
    coalesce(MAX(CASE WHEN regexp_full_match(Row_ID, '[0-9]+') THEN TRY_CAST(Row_ID AS BIGINT) END), 0) AS max_row_id,
    coalesce(MAX(CASE WHEN len(string_split(OrderID, '-')) = 3
                       AND regexp_full_match(string_split(OrderID, '-')[3], '[0-9]+')
                      THEN TRY_CAST(string_split(OrderID, '-')[3] AS BIGINT) END), 0) AS max_order_number
FROM feed_lines"""

ASSIGN_KEYS_SQL = f"""WITH {_master()},
firsts AS (SELECT ProductID, MIN(Row_ID) AS first_row_id FROM master GROUP BY ProductID),
new AS (SELECT * FROM firsts WHERE ProductID NOT IN (SELECT ProductID FROM dim_products))
SELECT ProductID, first_row_id,
       (SELECT coalesce(MAX(ProductKey), 0) FROM dim_products)
       + ROW_NUMBER() OVER (ORDER BY first_row_id, ProductID) AS ProductKey
FROM new"""

APPEND_PRODUCTS_SQL = f"""WITH {_master(_YEARLY)},
firsts AS (SELECT ProductID, ProductName, Category, SubCategory, Row_ID AS first_row_id FROM (
               SELECT *, ROW_NUMBER() OVER (PARTITION BY ProductID ORDER BY Row_ID) AS k FROM master)
           WHERE k = 1),
new AS (SELECT * FROM firsts WHERE ProductID NOT IN (SELECT ProductID FROM dim_products))
SELECT ProductKey, ProductID, ProductName, Category, SubCategory FROM dim_products
UNION ALL
SELECT (SELECT coalesce(MAX(ProductKey), 0) FROM dim_products)
       + ROW_NUMBER() OVER (ORDER BY first_row_id, ProductID), ProductID, ProductName, Category, SubCategory
FROM new"""

APPEND_LOCATIONS_SQL = f"""WITH {_master(_YEARLY)},
firsts AS (SELECT PostalCode, City, State, Country, Region, Row_ID AS first_row_id FROM (
               SELECT *, ROW_NUMBER() OVER (PARTITION BY PostalCode, City, State, Country
                                            ORDER BY Row_ID) AS k FROM master)
           WHERE k = 1),
new AS (SELECT * FROM firsts f WHERE NOT EXISTS (
            SELECT 1 FROM dim_geography g
            WHERE g.PostalCode IS NOT DISTINCT FROM f.PostalCode AND g.City IS NOT DISTINCT FROM f.City
              AND g.State IS NOT DISTINCT FROM f.State AND g.Country IS NOT DISTINCT FROM f.Country))
SELECT GeoKey, PostalCode, City, State, Country, Region FROM dim_geography
UNION ALL
SELECT (SELECT coalesce(MAX(GeoKey), 0) FROM dim_geography)
       + ROW_NUMBER() OVER (ORDER BY first_row_id), PostalCode, City, State, Country, Region
FROM new"""

APPEND_CUSTOMERS_SQL = f"""WITH {_master(_YEARLY)},
firsts AS (SELECT CustomerID, CustomerName, Segment, Row_ID AS first_row_id FROM (
               SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY Row_ID) AS k FROM master)
           WHERE k = 1),
new AS (SELECT * FROM firsts WHERE CustomerID NOT IN (SELECT CustomerID FROM dim_customers))
SELECT CustomerKey, CustomerID, CustomerName, Segment, StartDate, EndDate, IsCurrent FROM dim_customers
UNION ALL
SELECT (SELECT coalesce(MAX(CustomerKey), 0) FROM dim_customers)
       + ROW_NUMBER() OVER (ORDER BY first_row_id, CustomerID), CustomerID, CustomerName, Segment,
       TIMESTAMP '2022-01-01 00:00:00', CAST(NULL AS TIMESTAMP), true
FROM new"""

CUSTOMER_SNAPSHOT_SQL = f"""WITH {_master()}
SELECT CustomerID, CustomerName, Segment FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY file_name DESC, Row_ID DESC) AS k
    FROM master) WHERE k = 1"""

BUILD_FACT_SALES_SQL = f"""WITH {_master()},
p AS (SELECT ProductID, ProductName, Category, SubCategory, MIN(ProductKey) AS ProductKey
      FROM dim_products GROUP BY ALL),
c AS (SELECT CustomerID, CustomerName, arg_max(CustomerKey, (StartDate, CustomerKey)) AS CustomerKey
      FROM dim_customers WHERE IsCurrent GROUP BY ALL),
g AS (SELECT PostalCode, City, State, Country, MIN(GeoKey) AS GeoKey FROM dim_geography GROUP BY ALL)
SELECT m.Row_ID, m.OrderID, m.OrderDate, m.ShipDate, m.ShipMode, p.ProductKey, c.CustomerKey, g.GeoKey, m.Sales
FROM master m
LEFT JOIN p ON p.ProductID IS NOT DISTINCT FROM m.ProductID AND p.ProductName IS NOT DISTINCT FROM m.ProductName
           AND p.Category IS NOT DISTINCT FROM m.Category AND p.SubCategory IS NOT DISTINCT FROM m.SubCategory
LEFT JOIN c ON c.CustomerID IS NOT DISTINCT FROM m.CustomerID AND c.CustomerName IS NOT DISTINCT FROM m.CustomerName
LEFT JOIN g ON g.PostalCode IS NOT DISTINCT FROM m.PostalCode AND g.City IS NOT DISTINCT FROM m.City
           AND g.State IS NOT DISTINCT FROM m.State AND g.Country IS NOT DISTINCT FROM m.Country"""

def _cohort(who: str, source: str) -> str:
    return f"""WITH cy AS (
    SELECT {who} AS who, year(OrderDate) AS Order_Year, SUM(Sales) AS s FROM {source} GROUP BY 1, 2
), c AS (SELECT *, MIN(Order_Year) OVER (PARTITION BY who) AS Cohort_Year FROM cy),
cells AS (SELECT Cohort_Year, Order_Year, COUNT(who) AS Customers, ROUND(SUM(s), 2) AS Revenue
          FROM c GROUP BY 1, 2)
SELECT CAST(Cohort_Year AS BIGINT) AS Cohort_Year, CAST(Order_Year AS BIGINT) AS Order_Year,
       CAST(Order_Year - Cohort_Year AS BIGINT) AS Periods_Since_First, Customers,
       CAST(Revenue AS DOUBLE) AS Revenue,
       CAST(ROUND(CAST(Revenue AS DECIMAL(38, 10)) / NULLIF(Customers, 0), 2) AS DOUBLE) AS Avg_Revenue_per_Customer
FROM cells"""


COHORT_RETENTION_SQL = _cohort("CustomerKey", "fact_sales")
COHORT_RETENTION_BY_CUSTOMER_ID_SQL = _cohort(
    "d.CustomerID", "fact_sales f LEFT JOIN dim_customers d USING (CustomerKey)")

SHIPPING_PERFORMANCE_SQL = """WITH modes(ShipMode, lo, hi) AS (
    VALUES ('Same Day', 0, 1), ('First Class', 1, 3), ('Second Class', 2, 5), ('Standard Class', 4, 7)
), lines AS (
    SELECT f.ShipMode, CAST(f.ShipDate - f.OrderDate AS BIGINT) AS d, m.lo, m.hi
    FROM fact_sales f LEFT JOIN modes m USING (ShipMode) WHERE f.ShipMode IS NOT NULL
)
SELECT ShipMode,
       CAST(ROUND(CAST(SUM(d) AS DECIMAL(38, 10)) / NULLIF(COUNT(d), 0), 2) AS DOUBLE) AS Avg_Delay_Days,
       MIN(d) AS Min_Delay_Days, MAX(d) AS Max_Delay_Days,
       CAST(ANY_VALUE(lo) AS BIGINT) AS Expected_Min, CAST(ANY_VALUE(hi) AS BIGINT) AS Expected_Max,
       COUNT(*) FILTER (WHERE d IS NULL OR lo IS NULL OR d < lo OR d > hi) AS Anomalies,
       CAST(ROUND(CAST(COUNT(*) FILTER (WHERE d IS NULL OR lo IS NULL OR d < lo OR d > hi) * 100
                       AS DECIMAL(38, 10)) / COUNT(*), 3) AS DOUBLE) AS Anomaly_pct
FROM lines GROUP BY ShipMode"""

FEED_FILE_DRIFT_SQL = f"""WITH {_TYPED},
lines AS (
    SELECT DISTINCT ON (file_name, line_no) t.*, f.Row_ID AS raw_id,
           t.Row_ID IS NOT NULL AND t.OrderID IS NOT NULL AND t.OrderDate IS NOT NULL
           AND t.ShipMode IS NOT NULL AND t.CustomerID IS NOT NULL AND t.CustomerName IS NOT NULL
           AND t.Segment IS NOT NULL AND t.Country IS NOT NULL AND t.City IS NOT NULL
           AND t.State IS NOT NULL AND t.Region IS NOT NULL AND t.ProductID IS NOT NULL
           AND t.Category IS NOT NULL AND t.ProductName IS NOT NULL AND t.Sales IS NOT NULL
           AND (t.raw_ship_date IS NULL OR t.raw_ship_date = '' OR t.ShipDate IS NOT NULL) AS ok
    FROM typed t JOIN feed_lines f USING (file_name, line_no)
),
ids AS (SELECT DISTINCT file_name, Row_ID FROM lines WHERE ok)
SELECT l.file_name, COUNT(*) AS lines, COUNT(*) FILTER (WHERE NOT ok) AS rejected,
       COUNT(*) FILTER (WHERE ok) AS accepted,
       (SELECT COUNT(*) FROM ids WHERE ids.file_name = l.file_name
          AND Row_ID NOT IN (SELECT Row_ID FROM fact_sales)) AS new_row_ids,
       (SELECT COUNT(*) FROM ids WHERE ids.file_name = l.file_name
          AND Row_ID IN (SELECT Row_ID FROM fact_sales)) AS restated_row_ids
FROM lines l GROUP BY l.file_name"""

def _first_members(key: str, attrs: str, where: str = "TRUE") -> str:
    return f"""{_master(where)},
members AS (SELECT {key}, {attrs}, Row_ID AS first_row_id FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY {key} ORDER BY Row_ID) AS k FROM master) WHERE k = 1)"""


BUILD_DIM_PRODUCTS_SQL = f"""WITH {_first_members("ProductID", "ProductName, Category, SubCategory")}
SELECT ROW_NUMBER() OVER (ORDER BY first_row_id) AS ProductKey, ProductID, ProductName, Category, SubCategory
FROM members"""

BUILD_DIM_CUSTOMERS_SQL = f"""WITH {_first_members("CustomerID", "CustomerName, Segment")}
SELECT ROW_NUMBER() OVER (ORDER BY first_row_id) AS CustomerKey, CustomerID, CustomerName, Segment,
       TIMESTAMP '2022-01-01 00:00:00' AS StartDate, CAST(NULL AS TIMESTAMP) AS EndDate, true AS IsCurrent
FROM members"""

BUILD_DIM_GEOGRAPHY_SQL = f"""WITH {_first_members("PostalCode, City, State, Country", "Region")}
SELECT ROW_NUMBER() OVER (ORDER BY first_row_id) AS GeoKey, PostalCode, City, State, Country, Region
FROM members"""

SCD2_MERGE_SQL = f"""WITH {_master()},
snap AS (SELECT CustomerID, CustomerName, Segment FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY file_name DESC, Row_ID DESC) AS k
    FROM master) WHERE k = 1),
paired AS (SELECT c.CustomerKey, c.CustomerID, c.CustomerName IS NOT DISTINCT FROM s.CustomerName
                  AND c.Segment IS NOT DISTINCT FROM s.Segment AS same
           FROM dim_customers c JOIN snap s USING (CustomerID) WHERE c.IsCurrent),
opening AS (SELECT * FROM snap WHERE CustomerID NOT IN (SELECT CustomerID FROM paired WHERE same))
SELECT CustomerKey, CustomerID, CustomerName, Segment, StartDate,
       CASE WHEN CustomerKey IN (SELECT CustomerKey FROM paired WHERE NOT same)
            THEN TIMESTAMP '2022-02-01 00:00:00' ELSE EndDate END AS EndDate,
       CASE WHEN CustomerKey IN (SELECT CustomerKey FROM paired WHERE NOT same)
            THEN false ELSE IsCurrent END AS IsCurrent
FROM dim_customers
UNION ALL
SELECT (SELECT coalesce(MAX(CustomerKey), 0) FROM dim_customers) + ROW_NUMBER() OVER (ORDER BY CustomerID),
       CustomerID, CustomerName, Segment, TIMESTAMP '2022-02-01 00:00:00', CAST(NULL AS TIMESTAMP), true
FROM opening"""

BOOTSTRAP_WAREHOUSE_SQL = f"""WITH {_master(_YEARLY, last=False)},
p AS (SELECT ROW_NUMBER() OVER (ORDER BY Row_ID) AS ProductKey, ProductID, ProductName, Category, SubCategory
      FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY ProductID ORDER BY Row_ID) AS k FROM master) WHERE k = 1),
c AS (SELECT ROW_NUMBER() OVER (ORDER BY Row_ID) AS CustomerKey, CustomerID, CustomerName
      FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY Row_ID) AS k FROM master) WHERE k = 1),
g AS (SELECT ROW_NUMBER() OVER (ORDER BY Row_ID) AS GeoKey, PostalCode, City, State, Country
      FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY PostalCode, City, State, Country ORDER BY Row_ID) AS k
            FROM master) WHERE k = 1)
SELECT m.Row_ID, m.OrderID, m.OrderDate, m.ShipDate, m.ShipMode, p.ProductKey, c.CustomerKey, g.GeoKey, m.Sales
FROM master m
LEFT JOIN p ON p.ProductID = m.ProductID AND p.ProductName IS NOT DISTINCT FROM m.ProductName
           AND p.Category IS NOT DISTINCT FROM m.Category AND p.SubCategory IS NOT DISTINCT FROM m.SubCategory
LEFT JOIN c ON c.CustomerID = m.CustomerID AND c.CustomerName IS NOT DISTINCT FROM m.CustomerName
LEFT JOIN g ON g.PostalCode IS NOT DISTINCT FROM m.PostalCode AND g.City IS NOT DISTINCT FROM m.City
           AND g.State IS NOT DISTINCT FROM m.State AND g.Country IS NOT DISTINCT FROM m.Country"""

REFRESH_WAREHOUSE_SQL = f"""WITH {_TYPED},
ranked_all AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY Row_ID ORDER BY file_name DESC, line_no DESC) AS rn
               FROM accepted),
batch AS (SELECT * FROM ranked_all WHERE rn = 1),
ranked_yearly AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY Row_ID ORDER BY file_name DESC, line_no DESC) AS rn
                  FROM accepted WHERE {_YEARLY}),
yb AS (SELECT * FROM ranked_yearly WHERE rn = 1),
new_p AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY ProductID ORDER BY Row_ID) AS k FROM yb)
          WHERE k = 1 AND ProductID NOT IN (SELECT ProductID FROM dim_products)),
products AS (
    SELECT ProductKey, ProductID, ProductName, Category, SubCategory FROM dim_products
    UNION ALL
    SELECT (SELECT coalesce(MAX(ProductKey), 0) FROM dim_products) + ROW_NUMBER() OVER (ORDER BY Row_ID, ProductID),
           ProductID, ProductName, Category, SubCategory FROM new_p),
new_g AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY PostalCode, City, State, Country
                                                       ORDER BY Row_ID) AS k FROM yb) y
          WHERE k = 1 AND NOT EXISTS (SELECT 1 FROM dim_geography g
              WHERE g.PostalCode IS NOT DISTINCT FROM y.PostalCode AND g.City IS NOT DISTINCT FROM y.City
                AND g.State IS NOT DISTINCT FROM y.State AND g.Country IS NOT DISTINCT FROM y.Country)),
geography AS (
    SELECT GeoKey, PostalCode, City, State, Country, Region FROM dim_geography
    UNION ALL
    SELECT (SELECT coalesce(MAX(GeoKey), 0) FROM dim_geography) + ROW_NUMBER() OVER (ORDER BY Row_ID),
           PostalCode, City, State, Country, Region FROM new_g),
new_c AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY Row_ID) AS k FROM yb)
          WHERE k = 1 AND CustomerID NOT IN (SELECT CustomerID FROM dim_customers)),
customers1 AS (
    SELECT CustomerKey, CustomerID, CustomerName, Segment, StartDate, EndDate, IsCurrent FROM dim_customers
    UNION ALL
    SELECT (SELECT coalesce(MAX(CustomerKey), 0) FROM dim_customers) + ROW_NUMBER() OVER (ORDER BY Row_ID, CustomerID),
           CustomerID, CustomerName, Segment, TIMESTAMP '2022-01-01 00:00:00', CAST(NULL AS TIMESTAMP), true
    FROM new_c),
snap AS (SELECT CustomerID, CustomerName, Segment FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY file_name DESC, Row_ID DESC) AS k FROM batch)
    WHERE k = 1),
paired AS (SELECT c.CustomerKey, c.CustomerID, c.CustomerName IS NOT DISTINCT FROM s.CustomerName
                  AND c.Segment IS NOT DISTINCT FROM s.Segment AS same
           FROM customers1 c JOIN snap s USING (CustomerID) WHERE c.IsCurrent),
customers AS (
    SELECT CustomerKey, CustomerID, CustomerName, Segment, StartDate,
           CASE WHEN CustomerKey IN (SELECT CustomerKey FROM paired WHERE NOT same)
                THEN TIMESTAMP '2022-02-01 00:00:00' ELSE EndDate END AS EndDate,
           CASE WHEN CustomerKey IN (SELECT CustomerKey FROM paired WHERE NOT same)
                THEN false ELSE IsCurrent END AS IsCurrent
    FROM customers1
    UNION ALL
    SELECT (SELECT coalesce(MAX(CustomerKey), 0) FROM customers1) + ROW_NUMBER() OVER (ORDER BY CustomerID),
           CustomerID, CustomerName, Segment, TIMESTAMP '2022-02-01 00:00:00', CAST(NULL AS TIMESTAMP), true
    FROM snap WHERE CustomerID NOT IN (SELECT CustomerID FROM paired WHERE same)),
p AS (SELECT ProductID, ProductName, Category, SubCategory, MIN(ProductKey) AS ProductKey FROM products GROUP BY ALL),
c AS (SELECT CustomerID, CustomerName, arg_max(CustomerKey, (StartDate, CustomerKey)) AS CustomerKey
      FROM customers WHERE IsCurrent GROUP BY ALL),
g AS (SELECT PostalCode, City, State, Country, MIN(GeoKey) AS GeoKey FROM geography GROUP BY ALL),
restated AS (
    SELECT b.Row_ID, b.OrderID, b.OrderDate, b.ShipDate, b.ShipMode, p.ProductKey,
           CASE WHEN oc.CustomerID = b.CustomerID THEN f.CustomerKey ELSE c.CustomerKey END AS CustomerKey,
           g.GeoKey, b.Sales
    FROM batch b
    LEFT JOIN fact_sales f ON f.Row_ID = b.Row_ID
    LEFT JOIN customers oc ON oc.CustomerKey = f.CustomerKey
    LEFT JOIN p ON p.ProductID IS NOT DISTINCT FROM b.ProductID AND p.ProductName IS NOT DISTINCT FROM b.ProductName
               AND p.Category IS NOT DISTINCT FROM b.Category AND p.SubCategory IS NOT DISTINCT FROM b.SubCategory
    LEFT JOIN c ON c.CustomerID IS NOT DISTINCT FROM b.CustomerID AND c.CustomerName IS NOT DISTINCT FROM b.CustomerName
    LEFT JOIN g ON g.PostalCode IS NOT DISTINCT FROM b.PostalCode AND g.City IS NOT DISTINCT FROM b.City
               AND g.State IS NOT DISTINCT FROM b.State AND g.Country IS NOT DISTINCT FROM b.Country)
SELECT Row_ID, OrderID, OrderDate, ShipDate, ShipMode, ProductKey, CustomerKey, GeoKey, Sales
FROM fact_sales WHERE Row_ID NOT IN (SELECT Row_ID FROM batch)
UNION ALL
SELECT * FROM restated"""

WITHDRAW_DELIVERY_SQL = f"""WITH {_TYPED},
ranked AS (
    SELECT *, starts_with(file_name, '2019_') AS gone,
           ROW_NUMBER() OVER (PARTITION BY Row_ID ORDER BY file_name DESC, line_no DESC) AS latest,
           ROW_NUMBER() OVER (PARTITION BY Row_ID, starts_with(file_name, '2019_')
                              ORDER BY file_name DESC, line_no DESC) AS latest_of_kind
    FROM accepted
),
undone AS (SELECT Row_ID FROM ranked WHERE latest = 1 AND gone),
other AS (SELECT * FROM ranked WHERE latest_of_kind = 1 AND NOT gone)
SELECT Row_ID, OrderID, OrderDate, ShipDate, ShipMode, Sales, file_name AS source_file,
       Row_ID IN (SELECT Row_ID FROM undone) AS restored
FROM other
UNION ALL
SELECT Row_ID, OrderID, OrderDate, ShipDate, ShipMode, Sales, NULL, Row_ID IN (SELECT Row_ID FROM undone)
FROM fact_sales WHERE Row_ID NOT IN (SELECT Row_ID FROM other)"""

EXPORT_FEED_SQL = f"""WITH {_master()}
SELECT {_MASTER_COLS}, CAST(year(OrderDate) AS VARCHAR) || '.csv' AS file_name FROM master"""

STAGE_CSV_SQL = """WITH lines AS (
    SELECT DISTINCT file_name, line_no, Row_ID FROM feed_lines
), ids AS (
    SELECT file_name, Row_ID, COUNT(*) AS n FROM lines
    WHERE Row_ID IS NOT NULL AND Row_ID <> '' GROUP BY ALL
), files AS (
    SELECT file_name, COUNT(*) AS lines,
           COUNT(*) FILTER (WHERE Row_ID IS NULL OR Row_ID = '') AS blank_ids FROM lines GROUP BY ALL
)
SELECT f.file_name,
       f.blank_ids = 0 AND coalesce(r.repeated, 0) = 0 AS accepted,
       f.lines, coalesce(r.repeated, 0) AS repeated_row_ids
FROM files f LEFT JOIN (SELECT file_name, COUNT(*) AS repeated FROM ids WHERE n > 1 GROUP BY ALL) r
USING (file_name)"""

SALES_CUBE_SQL = """WITH lines AS (
    SELECT year(f.OrderDate) AS Year, month(f.OrderDate) AS Month, g.Region, g.State, p.Category, p.SubCategory,
           f.OrderID, c.CustomerID, f.Sales
    FROM fact_sales f LEFT JOIN dim_geography g USING (GeoKey) LEFT JOIN dim_products p USING (ProductKey)
    LEFT JOIN dim_customers c USING (CustomerKey)
)
SELECT CASE WHEN GROUPING(Month) = 0 THEN 'month' WHEN GROUPING(Year) = 0 THEN 'year' ELSE 'all' END AS time_level,
       CASE WHEN GROUPING(State) = 0 THEN 'state' WHEN GROUPING(Region) = 0 THEN 'region' ELSE 'all' END AS place_level,
       CASE WHEN GROUPING(SubCategory) = 0 THEN 'subcategory' WHEN GROUPING(Category) = 0 THEN 'category'
            ELSE 'all' END AS product_level,
       Year, Month, Region, State, Category, SubCategory, COUNT(*) AS Lines, COUNT(DISTINCT OrderID) AS Orders,
       COUNT(DISTINCT CustomerID) AS Customers, SUM(Sales) AS Revenue
FROM lines GROUP BY ROLLUP (Year, Month), ROLLUP (Region, State), ROLLUP (Category, SubCategory)"""

PUBLISH_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS rows FROM {t}"
    for t in ["dim_products", "dim_customers", "dim_geography", "fact_sales"])

ORACLES = {
    "cohort_retention": COHORT_RETENTION_SQL,
    "cohort_retention_by_customer_id": COHORT_RETENTION_BY_CUSTOMER_ID_SQL,
    "shipping_performance": SHIPPING_PERFORMANCE_SQL,
    "type_feed": TYPE_FEED_SQL,
    "quarantine_feed_lines": QUARANTINE_FEED_LINES_SQL,
    "upsert_staging": UPSERT_STAGING_SQL,
    "scan_batches": SCAN_BATCHES_SQL,
    "union_history": UNION_HISTORY_SQL,
    "insert_if_absent": INSERT_IF_ABSENT_SQL,
    "replace_by_key": REPLACE_BY_KEY_SQL,
    "retype_columns": RETYPE_COLUMNS_SQL,
    "check_dates": CHECK_DATES_SQL,
    "check_numbers": CHECK_NUMBERS_SQL,
    "check_blanks": CHECK_BLANKS_SQL,
    "locate_value": LOCATE_VALUE_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_required": CHECK_REQUIRED_SQL,
    "check_references": CHECK_REFERENCES_SQL,
    "load_counts": LOAD_COUNTS_SQL,
    "high_water_marks": HIGH_WATER_MARKS_SQL,
    "assign_keys": ASSIGN_KEYS_SQL,
    "append_products": APPEND_PRODUCTS_SQL,
    "append_locations": APPEND_LOCATIONS_SQL,
    "append_customers": APPEND_CUSTOMERS_SQL,
    "customer_snapshot": CUSTOMER_SNAPSHOT_SQL,
    "build_fact_sales": BUILD_FACT_SALES_SQL,
    "customer_history_audit": CUSTOMER_HISTORY_AUDIT_SQL,
    "feed_file_drift": FEED_FILE_DRIFT_SQL,
    "build_dim_products": BUILD_DIM_PRODUCTS_SQL,
    "build_dim_customers": BUILD_DIM_CUSTOMERS_SQL,
    "build_dim_geography": BUILD_DIM_GEOGRAPHY_SQL,
    "scd2_merge": SCD2_MERGE_SQL,
    "export_feed": EXPORT_FEED_SQL,
    "bootstrap_warehouse": BOOTSTRAP_WAREHOUSE_SQL,
    "refresh_warehouse": REFRESH_WAREHOUSE_SQL,
    "withdraw_delivery": WITHDRAW_DELIVERY_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "publish_tables": PUBLISH_TABLES_SQL,
}

# Statements for jobs that first write the landed feed out as files; the entry
# module pairs them with those jobs.
FILE_JOB_ORACLES = {
    "stream_feed_to_master": REPLACE_BY_KEY_SQL,
}


def duckdb_sql() -> dict[str, str]:
    return {**ORACLES, **FILE_JOB_ORACLES}
