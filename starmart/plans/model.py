"""The warehouse's data model: eight staging tables, six dimensions, two fact tables and two views."""

from datetime import date

from starmart.functions.dates import (
    YEARS,
    calendar_years_between,
    fill_open_end,
    tenure_years,
)
from starmart.functions.money import MONEY
from starmart.warehouse.table import LOAD_RUN, Field, Table
from starmart.warehouse.views import StarView

STAGING_HR = "staging_hr"
HR = "hr"
STAGING_SALES = "staging_sales"
SALES = "sales"
STAGING_SCHEMA_BY_SUBJECT = {HR: STAGING_HR, SALES: STAGING_SALES}

# As-of date for HR reports, also used as the end date of open assignments.
REPORTING_DATE = date(2014, 12, 26)

# The gender codes that the employee dimension accepts.
GENDER_CODES = ("M", "F", "U")

# The grain of the date dimension is a combination of these dates found on an order, not a calendar day.
DATE_TRIPLE = ("order_date", "due_date", "ship_date")


def _text_field(name: str, max_length: int) -> Field:
    return Field(name, "string", limit=max_length)


_MODIFIED_DATE_FIELD = Field("modified_date", "timestamp_ntz")
_DEPARTMENT_FIELDS = (
    Field("department_id", "bigint"),
    _text_field("name", 50),
    _text_field("group_name", 50),
)
_PRODUCT_FIELDS = (
    _text_field("product_number", 25),
    _text_field("name", 50),
    Field("make_flag", "boolean"),
)
_CUSTOMER_FIELDS = (
    Field("customer_id", "bigint"),
    _text_field("title", 10),
    _text_field("first_name", 50),
    _text_field("middle_name", 50),
    _text_field("last_name", 50),
)
_TERRITORY_FIELDS = (
    Field("territory_id", "bigint"),
    _text_field("name", 50),
    _text_field("country", 10),
    _text_field("territory_group", 50),
)
_DATE_FIELDS = tuple(Field(name, "date") for name in DATE_TRIPLE)

STG_EMPLOYEE = Table(
    STAGING_HR,
    "stg_employee",
    (
        Field("employee_id", "bigint"),
        _text_field("national_id_number", 15),
        _text_field("login_id", 256),
        _text_field("job_title", 50),
        Field("birth_date", "date"),
        _text_field("gender", 1),
        Field("hire_date", "date"),
        _MODIFIED_DATE_FIELD,
    ),
    key=("employee_id",),
)
STG_DEPARTMENT = Table(
    STAGING_HR,
    "stg_department",
    (*_DEPARTMENT_FIELDS, _MODIFIED_DATE_FIELD),
    key=("department_id",),
)
STG_DEPARTMENT_HISTORY = Table(
    STAGING_HR,
    "stg_department_history",
    (
        Field("employee_id", "bigint"),
        Field("department_id", "bigint"),
        Field("start_date", "date"),
        Field("end_date", "date"),
        _MODIFIED_DATE_FIELD,
    ),
)
STG_PRODUCT = Table(
    STAGING_SALES, "stg_product", _PRODUCT_FIELDS, key=("product_number",)
)
STG_CUSTOMER = Table(
    STAGING_SALES, "stg_customer", _CUSTOMER_FIELDS, key=("customer_id",)
)
STG_TERRITORY = Table(
    STAGING_SALES, "stg_territory", _TERRITORY_FIELDS, key=("territory_id",)
)
STG_DATE = Table(STAGING_SALES, "stg_date", _DATE_FIELDS)
STG_SALES = Table(
    STAGING_SALES,
    "stg_sales",
    (
        Field("territory_id", "bigint"),
        _text_field("product_number", 25),
        Field("customer_id", "bigint"),
        *_DATE_FIELDS,
        Field("order_qty", "int"),
        Field("unit_price", MONEY),
        Field("line_total", MONEY),
    ),
)

DIM_EMPLOYEE = Table(
    HR,
    "dim_employee",
    (
        Field("employee_id", "bigint"),
        _text_field("job_title", 50),
        Field("birth_date", "date"),
        Field("gender", "string", allowed=GENDER_CODES),
        _MODIFIED_DATE_FIELD,
    ),
    key=("employee_id",),
    partition_by=LOAD_RUN,
)
DIM_DEPARTMENT = Table(
    HR,
    "dim_department",
    _DEPARTMENT_FIELDS,
    key=("department_id",),
    partition_by=LOAD_RUN,
)
DIM_PRODUCT = Table(
    SALES,
    "dim_product",
    _PRODUCT_FIELDS,
    key=("product_number",),
    partition_by=LOAD_RUN,
)
DIM_CUSTOMER = Table(
    SALES, "dim_customer", _CUSTOMER_FIELDS, key=("customer_id",), partition_by=LOAD_RUN
)
DIM_TERRITORY = Table(
    SALES,
    "dim_territory",
    _TERRITORY_FIELDS,
    key=("territory_id",),
    partition_by=LOAD_RUN,
)
DIM_DATE = Table(
    SALES,
    "dim_date",
    (Field("date_id", "bigint"), *_DATE_FIELDS),
    key=("date_id",),
    numbered_by=DATE_TRIPLE,
    partition_by=LOAD_RUN,
)

FACT_EMPLOYEE_DEPARTMENT = Table(
    HR,
    "fact_employee_department",
    (
        Field("fact_id", "bigint"),
        Field("department_id", "bigint", required=True, references=DIM_DEPARTMENT),
        Field("employee_id", "bigint", required=True, references=DIM_EMPLOYEE),
        Field("start_date", "date", required=True),
        Field("end_date", "date"),
        Field("latest_modified_date", "timestamp_ntz", required=True),
        Field("birth_date", "date"),
        Field(
            "years_worked",
            YEARS,
            computed=lambda: tenure_years(
                "start_date", fill_open_end("end_date", "latest_modified_date")
            ),
        ),
        Field(
            "age",
            "int",
            computed=lambda: calendar_years_between(
                "birth_date", "latest_modified_date"
            ),
        ),
    ),
    key=("fact_id",),
    numbered_by=(
        "employee_id",
        "department_id",
        "start_date",
        "end_date",
        "latest_modified_date",
    ),
    partition_by=LOAD_RUN,
)
FACT_SALES = Table(
    SALES,
    "fact_sales",
    (
        Field("territory_id", "bigint", references=DIM_TERRITORY),
        Field("product_number", "string", references=DIM_PRODUCT),
        Field("customer_id", "bigint", references=DIM_CUSTOMER),
        Field("date_id", "bigint", references=DIM_DATE),
        Field("order_qty", "bigint"),
        Field("unit_price", MONEY),
        Field("line_total", MONEY),
    ),
    key=("territory_id", "product_number", "customer_id", "date_id"),
    partition_by=LOAD_RUN,
    sorted_by=("date_id",),
)

HR_VIEW = StarView(
    "hr_view",
    FACT_EMPLOYEE_DEPARTMENT,
    {
        "fact_id": "fact.fact_id",
        "employee_id": "fact.employee_id",
        "job_title": "dim_employee.job_title",
        "birth_date": "dim_employee.birth_date",
        "gender": "dim_employee.gender",
        "department_id": "fact.department_id",
        "department_name": "dim_department.name",
        "group_name": "dim_department.group_name",
        "start_date": "fact.start_date",
        "end_date": "fact.end_date",
        "years_worked": "fact.years_worked",
        "age": "fact.age",
        "latest_modified_date": "fact.latest_modified_date",
    },
)
SALES_VIEW = StarView(
    "sales_view",
    FACT_SALES,
    {
        "territory_id": "fact.territory_id",
        "territory_name": "dim_territory.name",
        "country": "dim_territory.country",
        "territory_group": "dim_territory.territory_group",
        "product_number": "dim_product.product_number",
        "product_name": "dim_product.name",
        "customer_id": "dim_customer.customer_id",
        "first_name": "dim_customer.first_name",
        "last_name": "dim_customer.last_name",
        "order_date": "dim_date.order_date",
        "due_date": "dim_date.due_date",
        "ship_date": "dim_date.ship_date",
        "total_order_qty": "fact.order_qty",
        "total_sales": "fact.line_total",
        "unit_price": "fact.unit_price",
    },
)
