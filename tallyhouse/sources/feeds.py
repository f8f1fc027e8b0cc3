"""Names and declared schemas of the raw feeds. No source declares a key or a required column."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

CUSTOMER_DELIVERIES = "crm_cust_delta"
PRODUCT_DELIVERIES = "crm_prd_delta"
SALES_DELIVERIES = "crm_sales_delta"
DELIVERIES = {
    CUSTOMERS: CUSTOMER_DELIVERIES,
    PRODUCTS: PRODUCT_DELIVERIES,
    SALES: SALES_DELIVERIES,
}
LANDED_RECORDS = "feed_records"

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")

# Maximum length of feed string columns, in code points. It is stored as column metadata, which
# Spark preserves as long as the column is not transformed.
TEXT_WIDTH = 50
_MAX_LENGTH_KEY = "max_length"

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DATE = DateType()


def declared_width(field: StructField) -> int | None:
    """Return the field's declared maximum length in code points, or None if it has no limit."""
    return field.metadata.get(_MAX_LENGTH_KEY)


def _build_feed_schema(**column_types: DataType) -> StructType:
    return StructType(
        [
            StructField(
                name,
                dtype,
                metadata={_MAX_LENGTH_KEY: TEXT_WIDTH} if dtype == _TEXT else None,
            )
            for name, dtype in column_types.items()
        ]
    )


def _build_delivery_schema(feed_schema: StructType) -> StructType:
    return StructType([*feed_schema.fields, StructField("delivery_date", _DATE)])


# The schema of each feed. Column order matches the source extracts.
FEEDS = {
    CUSTOMERS: _build_feed_schema(
        cst_id=_ID,
        cst_key=_TEXT,
        cst_firstname=_TEXT,
        cst_lastname=_TEXT,
        cst_marital_status=_TEXT,
        cst_gndr=_TEXT,
        cst_create_date=_DATE,
    ),
    PRODUCTS: _build_feed_schema(
        prd_id=_ID,
        prd_key=_TEXT,
        prd_nm=_TEXT,
        prd_cost=_INT,
        prd_line=_TEXT,
        prd_start_dt=_DATE,
        prd_end_dt=_DATE,
    ),
    SALES: _build_feed_schema(
        sls_ord_num=_TEXT,
        sls_prd_key=_TEXT,
        sls_cust_id=_ID,
        sls_order_dt=_INT,
        sls_ship_dt=_INT,
        sls_due_dt=_INT,
        sls_sales=_INT,
        sls_quantity=_INT,
        sls_price=_INT,
    ),
    DEMOGRAPHICS: _build_feed_schema(cid=_TEXT, bdate=_DATE, gen=_TEXT),
    LOCATIONS: _build_feed_schema(cid=_TEXT, cntry=_TEXT),
    CATEGORIES: _build_feed_schema(
        id=_TEXT, cat=_TEXT, subcat=_TEXT, maintenance=_TEXT
    ),
}

SCHEMAS = {
    **FEEDS,
    CUSTOMER_DELIVERIES: _build_delivery_schema(FEEDS[CUSTOMERS]),
    PRODUCT_DELIVERIES: _build_delivery_schema(FEEDS[PRODUCTS]),
    SALES_DELIVERIES: _build_delivery_schema(FEEDS[SALES]),
    LANDED_RECORDS: StructType(
        [
            StructField("record_id", _ID),
            StructField("feed", _TEXT),
            StructField("file_name", _TEXT),
            StructField("received_at", TimestampNTZType()),
            StructField("record_no", _ID),
            StructField("record_text", _TEXT),
        ]
    ),
}
