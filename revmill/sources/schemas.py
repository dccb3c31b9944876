"""Schema definitions and validation for the source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
DECIMAL = DecimalType(18, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "leads": _build_schema(
        leadid=TEXT,
        product=TEXT,
        activity=TEXT,
        accountid=TEXT,
        customer_id=BIGINT,
        created_by=TEXT,
        assign_to=TEXT,
        company_name=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        phone_mobile=TEXT,
        emails=TEXT,
        date_entered=TIME,
        status=TEXT,
        leadlifetime=INT,
        date_converted=TIME,
        description=TEXT,
        lead_source=TEXT,
        campaign=TEXT,
        campaignnum=BIGINT,
        media=TEXT,
        date_modified=TIME,
        status_changed=TIME,
        do_not_call=BOOLEAN,
        statustype=TEXT,
        campaign_date_entered=TIME,
        marketing_campaign=TEXT,
        country=TEXT,
    ),
    "interactions": _build_schema(
        interaction_id=BIGINT,
        customer_ids=TEXT,
        interaction=TEXT,
        interaction_at=TIME,
        duration=INT,
        direction=TEXT,
        status=TEXT,
        phone_number=TEXT,
        admin_user_name=TEXT,
        department=TEXT,
        from_email=TEXT,
        to_email=TEXT,
        products=TEXT,
        loaded_at=TIME,
    ),
    "customers": _build_schema(
        accountid=TEXT,
        customer_id=BIGINT,
        estimated_profit=DECIMAL,
        account_group=TEXT,
        groupcategory=TEXT,
        is_temporary=INT,
    ),
    "opportunities": _build_schema(
        leadid=TEXT,
        opportunity_mid_status=TEXT,
        is_deleted=BOOLEAN,
        product_type_c=TEXT,
        product_amount=INT,
        product_price=DECIMAL,
    ),
    "campaign_costs": _build_schema(
        campaignid=BIGINT,
        cost_year=INT,
        cost_month=INT,
        cost_per_lead_usd=DECIMAL,
        cost_per_lead_ils=DECIMAL,
    ),
    "sales_ledger": _build_schema(
        customer_id=BIGINT,
        ledger=TEXT,
        sales_group=TEXT,
        saley_n=TEXT,
        createdbydepartment=TEXT,
    ),
    "invoices": _build_schema(
        invoice_id=BIGINT, invoice_num=INT, customer_id=BIGINT, is_deleted=BOOLEAN
    ),
    "billing_lines": _build_schema(
        invoice_id=BIGINT,
        invoice_date=DATE,
        domain_name=TEXT,
        customer_id=TEXT,
        customer_name=TEXT,
        feature_name=TEXT,
        feature_total_price=DECIMAL,
        customerinvoicestatus=TEXT,
        customer_type=TEXT,
        is_deleted=BOOLEAN,
        loaded_at=TIME,
    ),
    "projects": _build_schema(
        id=BIGINT,
        title=TEXT,
        description=TEXT,
        created_at=TEXT,
        updated_at=TEXT,
        start_date=DATE,
        end_date=DATE,
        category=TEXT,
        creator=TEXT,
        manager=TEXT,
        assigned=TEXT,
    ),
    "tasks": _build_schema(
        id=BIGINT,
        ticket=TEXT,
        title=TEXT,
        description=TEXT,
        project=TEXT,
        task_list=TEXT,
        stage=TEXT,
        creator=TEXT,
        assigned=TEXT,
        comment_count=INT,
        percent_progress=INT,
        parent_id=BIGINT,
        sub_tasks=INT,
        created_at=TIME,
        start_date=DATE,
        updated_at=TIME,
        completed=BOOLEAN,
        completed_at=TIME,
        completed_by=BIGINT,
        estimated_mins=DECIMAL,
        estimated_hours=DECIMAL,
        loaded_at=TIME,
    ),
    "people": _build_schema(id=BIGINT, first_name=TEXT, last_name=TEXT),
    "categories": _build_schema(id=BIGINT, category_name=TEXT),
}

# String columns that contain JSON. In landed API files, these are nested values.
JSON_COLUMNS = {
    "projects": ("category", "creator", "manager", "assigned"),
    "tasks": ("project", "task_list", "stage", "creator", "assigned"),
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has a different data type."""


def check_schema(name: str, expected: StructType, actual: StructType) -> None:
    """Raise ``SchemaMismatch`` listing all missing or mistyped columns. Ignore extra columns."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatch(f"{name}: {'; '.join(errors)}")
