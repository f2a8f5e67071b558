"""Warehouse table names and schema definitions.

The source systems do not enforce key or NOT NULL constraints, so every column is nullable.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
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
CONTACTS = "crm_cust_contact"
STAGED_CUSTOMERS = "stg_crm_cust_info"
STAGED_CONTACTS = "stg_crm_cust_contact"
STAGED_SALES = "stg_crm_sales_details"
FEED_LINES = "feed_lines"
DAILY_FEED_LINES = "daily_feed_lines"

# Maximum character length of feed string columns, with overrides for the wider contact columns.
DEFAULT_TEXT_WIDTH = 50
TEXT_WIDTH_OVERRIDES = {"name": 100, "email": 100}

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE, TIMESTAMP = DateType(), TimestampNTZType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def extend_schema(schema: StructType, **column_types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given nullable columns appended."""
    return StructType(schema.fields + columns(**column_types).fields)


def text_columns(schema: StructType) -> list[str]:
    """Return the names of the string columns in ``schema``."""
    return [field.name for field in schema if field.dataType == TEXT]


def declared_widths(schema: StructType) -> dict[str, int]:
    """Return the maximum character length of each string column in ``schema``."""
    return {
        name: TEXT_WIDTH_OVERRIDES.get(name, DEFAULT_TEXT_WIDTH)
        for name in text_columns(schema)
    }


# Schemas of the six source feeds, with columns in file order.
BRONZE = {
    CUSTOMERS: columns(
        cst_id=BIGINT,
        cst_key=TEXT,
        cst_firstname=TEXT,
        cst_lastname=TEXT,
        cst_marital_status=TEXT,
        cst_gndr=TEXT,
        cst_create_date=DATE,
    ),
    PRODUCTS: columns(
        prd_id=BIGINT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=TIMESTAMP,
        prd_end_dt=TIMESTAMP,
    ),
    SALES: columns(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=INT,
        sls_ship_dt=INT,
        sls_due_dt=INT,
        sls_sales=INT,
        sls_quantity=INT,
        sls_price=INT,
    ),
    DEMOGRAPHICS: columns(cid=TEXT, bdate=DATE, gen=TEXT),
    LOCATIONS: columns(cid=TEXT, cntry=TEXT),
    CATEGORIES: columns(id=TEXT, cat=TEXT, subcat=TEXT, maintenance=TEXT),
}

# Only products and sales change schema in silver. Stored silver tables also append LOAD_TIME_COLUMN.
SILVER = {
    **BRONZE,
    PRODUCTS: columns(
        prd_id=BIGINT,
        cat_id=TEXT,
        prd_key=TEXT,
        prd_nm=TEXT,
        prd_cost=INT,
        prd_line=TEXT,
        prd_start_dt=DATE,
        prd_end_dt=DATE,
    ),
    SALES: columns(
        sls_ord_num=TEXT,
        sls_prd_key=TEXT,
        sls_cust_id=BIGINT,
        sls_order_dt=DATE,
        sls_ship_dt=DATE,
        sls_due_dt=DATE,
        sls_sales=BIGINT,
        sls_quantity=INT,
        sls_price=BIGINT,
    ),
}
LOAD_TIME_COLUMN = "dwh_create_date"

# Star schema fact and dimension tables.
FACT = columns(
    order_number=TEXT,
    product_key=BIGINT,
    customer_key=BIGINT,
    order_date=DATE,
    ship_date=DATE,
    due_date=DATE,
    sales_amount=BIGINT,
    quantity=INT,
    price=BIGINT,
)
CUSTOMER_DETAILS = columns(
    customer_id=BIGINT,
    customer_number=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    country=TEXT,
    gender=TEXT,
    birthdate=DATE,
    create_date=DATE,
)
DIM_CUSTOMERS = StructType([StructField("customer_key", BIGINT), *CUSTOMER_DETAILS])
DIM_PRODUCT = columns(
    product_key=BIGINT,
    product_id=BIGINT,
    product_number=TEXT,
    product_name=TEXT,
    category_id=TEXT,
    category=TEXT,
    subcategory=TEXT,
    maintenance=TEXT,
    cost=INT,
    product_line=TEXT,
    start_date=DATE,
)

CONTACT = columns(customerid=TEXT, name=TEXT, email=TEXT)
CONTACT_CHANGE = extend_schema(CONTACT, updatedate=TIMESTAMP)

FEED_LINE = columns(file_name=TEXT, line_no=BIGINT, feed=TEXT, line=TEXT)
REJECTED_LINE = extend_schema(FEED_LINE, reason=TEXT)

# Schemas of all tables in a dataset directory.
DATASET = {
    **BRONZE,
    CONTACTS: CONTACT,
    STAGED_CUSTOMERS: extend_schema(BRONZE[CUSTOMERS], batch_no=INT),
    STAGED_CONTACTS: extend_schema(CONTACT_CHANGE, batch_no=INT),
    STAGED_SALES: extend_schema(BRONZE[SALES], batch_no=INT),
    FEED_LINES: FEED_LINE,
    DAILY_FEED_LINES: FEED_LINE,
}
