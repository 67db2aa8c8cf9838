"""The standard legacy schema: tables, keys, data quality rules and normalized design.

These are only defaults. Every job takes its keys, rules and design as arguments.
"""

from __future__ import annotations

from rehouse.operators.constraints import Field
from rehouse.operators.dimensions import Dimension, CompositeDimension
from rehouse.operators.entities import Entity
from rehouse.operators.foreign_keys import ForeignKey
from rehouse.operators.rules import Rule

DATA_COLUMNS = {
    "customers": {
        "cust_id": "bigint",
        "name": "string",
        "city": "string",
        "phone": "string",
    },
    "employees": {
        "emp_id": "bigint",
        "emp_name": "string",
        "dept": "string",
        "doj": "date",
        "active": "boolean",
    },
    "products": {
        "prod_id": "bigint",
        "prod_name": "string",
        "price": "decimal(14,2)",
        "stock": "bigint",
    },
    "orders": {
        "order_id": "bigint",
        "cust_id": "bigint",
        "order_dt": "date",
        "amount": "decimal(14,2)",
    },
    "shipments": {
        "ship_no": "bigint",
        "resend_of": "bigint",
        "order_id": "bigint",
        "cust_id": "bigint",
        "cust_name": "string",
        "postcode": "string",
        "city": "string",
        "province": "string",
        "carrier": "string",
        "carrier_nm": "string",
        "ship_mode": "string",
        "ship_dt": "date",
        "weight": "decimal(14,2)",
        "freight": "decimal(14,2)",
        "insured": "boolean",
        "signed_by": "string",
        "fax": "string",
        "gate_code": "string",
        "remark": "string",
        "spare": "string",
    },
}

# Tables not listed here have no primary key and are append-only.
KEYS = {
    "customers": "cust_id",
    "employees": "emp_id",
    "products": "prod_id",
    "orders": "order_id",
}

# The five standard rules and their messages. Unlike $, \z rejects a trailing newline.
NAME_RULE = Rule("customers", "name", "required", msg="Customer name is missing")
PHONE_RULE = Rule(
    "customers",
    "phone",
    "regex",
    pattern=r"^[0-9]{10}\z",
    msg="Invalid Phone Number (Must be 10 digits)",
)
AMOUNT_RULE = Rule(
    "orders",
    "amount",
    "range",
    min_value=1,
    msg="Order amount cannot be zero or negative",
)
ORDER_DATE_RULE = Rule("orders", "order_dt", "required", msg="Order Date is missing")
DEPT_RULE = Rule(
    "employees",
    "dept",
    "enum",
    allowed=("IT", "HR", "SALES", "ADMIN"),
    msg="Invalid Department Name",
)
RULES = (NAME_RULE, PHONE_RULE, AMOUNT_RULE, ORDER_DATE_RULE, DEPT_RULE)
ORDER_CHECKS = {"missing_date": ORDER_DATE_RULE, "low_amount": AMOUNT_RULE}

# The six tables of the normalized schema. Ids are 64-bit because ids from many sites overflow INT.
CITIES = Dimension("cities", "city", "city_id", "city_name", max_length=50)
DEPARTMENTS = Dimension("departments", "dept", "dept_id", "dept_name", max_length=50)
CUSTOMERS = Entity(
    "customers_norm",
    source="customers",
    fields=(
        Field("cust_id", "BIGINT", required=True),
        Field("name", "VARCHAR(50)", required=True),
        Field("city", "VARCHAR(50)"),
        Field("phone", "VARCHAR(20)"),
    ),
    dimensions=(CITIES,),
)
EMPLOYEES = Entity(
    "employees_norm",
    source="employees",
    fields=(
        Field("emp_id", "BIGINT", required=True),
        Field("emp_name", "VARCHAR(50)", required=True),
        Field("dept", "VARCHAR(50)"),
        Field("doj", "DATE"),
        Field("active", "BOOLEAN"),
    ),
    dimensions=(DEPARTMENTS,),
)
PRODUCTS = Entity(
    "products_norm",
    source="products",
    fields=(
        Field("prod_id", "BIGINT", required=True),
        Field("prod_name", "VARCHAR(50)", required=True),
        Field("price", "DECIMAL(10,2)"),
        Field("stock", "INT"),
    ),
)
ORDERS = Entity(
    "orders_norm",
    source="orders",
    fields=(
        Field("order_id", "BIGINT", required=True),
        Field("cust_id", "BIGINT"),
        Field("order_dt", "DATE"),
        Field("amount", "DECIMAL(10,2)"),
    ),
    foreign_keys=(ForeignKey("cust_id", "customers_norm", "cust_id"),),
)
DESIGN = (CUSTOMERS, EMPLOYEES, PRODUCTS, ORDERS)

# Dimension tables extracted from the denormalized shipments table, in dependency order.
SHIPMENT_MASTERS = (
    CompositeDimension("provinces", "province_id", ("province",)),
    CompositeDimension("places", "place_id", ("postcode", "city", "province_id")),
    CompositeDimension("carriers", "carrier_id", ("carrier", "carrier_nm")),
)

USER_FIELDS = (
    Field("user_id", "BIGINT", required=True, unique=True),
    Field("username", "VARCHAR(50)", required=True, unique=True),
    Field("email", "VARCHAR(255)", unique=True),
    Field("age", "INT", check="age >= 0"),
)
