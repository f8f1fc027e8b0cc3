"""Mappings from star schema columns to their silver source columns.

Shared by the jobs that build the star schema and the views that publish it. A dimension's column
order is also the tie-break order used when assigning its surrogate keys.
"""

from tallyhouse.profiles import Profile

A = Profile.REPAIRING
B = Profile.MATERIALIZED
C = Profile.LIGHT


def _customer_columns(number: str) -> dict[str, str]:
    return {
        "customer_id": "cst_id",
        number: "cst_key",
        "first_name": "cst_firstname",
        "last_name": "cst_lastname",
        "country": "cntry",
        "marital_status": "cst_marital_status",
        "gender": "cst_gndr",
        "birth_date": "bdate",
        "create_date": "cst_create_date",
    }


CUSTOMER_COLUMNS = {
    A: _customer_columns("customer_number"),
    B: _customer_columns("customer_code"),
    C: _customer_columns("customer_number"),
}

PRODUCT_COLUMNS = {
    A: {
        "product_id": "prd_id",
        "product_number": "sls_prd_key",
        "product_name": "prd_nm",
        "category_id": "cat_id",
        "category": "cat",
        "subcategory": "subcat",
        "maintenance": "maintenance",
        "product_cost": "prd_cost",
        "product_line": "prd_line",
        "start_dt": "prd_start_dt",
    },
    B: {
        "product_id": "prd_id",
        "product_code": "prd_key",
        "product_sls_key": "prd_sls_key",
        "product_name": "prd_nm",
        "product_cost": "prd_cost",
        "product_line": "prd_line",
        "start_date": "prd_start_dt",
        "end_date": "prd_end_dt",
        "category": "cat",
        "subcategory": "subcat",
        "maintenance_flag": "maintenance",
    },
    C: {
        "product_id": "prd_id",
        "product_number": "prd_key",
        "product_name": "prd_nm",
        "product_cost": "prd_cost",
        "product_line": "prd_line",
    },
}

# Leading sort columns for surrogate key assignment.
CUSTOMER_ORDER = ("customer_id",)
PRODUCT_ORDER = {
    A: ("start_dt", "product_number"),
    B: ("product_id",),
    C: ("product_id",),
}

# An order line's customer and product foreign keys...
SOLD_TO, SOLD_ITEM = "sls_cust_id", "sls_prd_key"
# ...and the corresponding join keys in the dimensions.
CUSTOMER_JOIN_KEY = "customer_id"
PRODUCT_JOIN_KEY = {A: "product_number", B: "product_sls_key", C: "product_number"}


def _line_columns(
    order_date_col: str, ship_date_col: str, due_date_col: str
) -> dict[str, str]:
    return {
        "order_number": "sls_ord_num",
        "order_date": order_date_col,
        "shipping_date": ship_date_col,
        "due_date": due_date_col,
        "sales_amount": "sls_sales",
        "quantity": "sls_quantity",
        "price": "sls_price",
    }


LINE_COLUMNS = {
    A: _line_columns("sls_order_dt", "sls_ship_dt", "sls_due_dt"),
    B: _line_columns("order_date", "ship_date", "due_date"),
    C: _line_columns("sls_order_dt", "sls_ship_dt", "sls_due_dt"),
}

MEASURES = ("sales_amount", "quantity", "price")

# Role-playing date keys in profile B's fact table, mapped to their source date columns.
DATE_ROLES = {
    "order_date_key": "order_date",
    "ship_date_key": "shipping_date",
    "due_date_key": "due_date",
}

# Fact columns for profiles A and C, selected from order lines after the dimension key lookup.
FULL_FACT_COLUMNS = (
    "order_number",
    "product_key",
    "customer_key",
    f"{SOLD_TO} AS customer_id",
    *DATE_ROLES.values(),
    *MEASURES,
)
