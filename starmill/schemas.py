"""Warehouse table definitions. Schemas are always explicit, never inferred from the data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, columns and constraints.

    A ``varchar(n)`` column is stored as a string; its width is profiled, never enforced.
    ``parents`` are the tables referenced by this table's foreign keys, and ``folders`` maps each
    partition column to the SQL expression that computes it. ``defaults`` fill columns that are
    missing on write; they do not replace nulls. An ``optional`` input is treated as empty when
    it is missing.
    """

    name: str
    declared: Mapping[str, str]
    primary_key: str | None = None
    natural_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()
    folders: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, int] = field(default_factory=dict)
    optional: bool = False

    @classmethod
    def like(cls, name: str, df: DataFrame, **constraints) -> Table:
        """Define a derived table with the schema of ``df``."""
        return cls(name, dict(df.dtypes), **constraints)

    @property
    def columns(self) -> list[str]:
        return list(self.declared)

    @property
    def widths(self) -> dict[str, int]:
        """The declared width of each ``varchar`` column."""
        return {
            column: int(dtype.removeprefix("varchar").strip("()"))
            for column, dtype in self.declared.items()
            if dtype.startswith("varchar")
        }

    @property
    def types(self) -> dict[str, str]:
        """The Spark type of each column."""
        return {**self.declared, **dict.fromkeys(self.widths, "string")}

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())


ID = "varchar(50)"
ZIP_PREFIX = "varchar(10)"
NAME = "varchar(100)"
STATE = "varchar(5)"
LABEL = "varchar(30)"
TIME_TEXT = "varchar(30)"
NUMBER_TEXT = "varchar(10)"
AMOUNT = "decimal(12,2)"
TOTAL = "decimal(18,2)"
TIME = "timestamp_ntz"

# Staging tables: column order and spelling match the source files.

STG_CUSTOMERS = Table(
    "stg_customers",
    dict(
        customer_id=ID,
        customer_unique_id=ID,
        customer_zip_code_prefix=ZIP_PREFIX,
        customer_city=NAME,
        customer_state=STATE,
    ),
    natural_key=("customer_id",),
)
STG_SELLERS = Table(
    "stg_sellers",
    dict(
        seller_id=ID,
        seller_zip_code_prefix=ZIP_PREFIX,
        seller_city=NAME,
        seller_state=STATE,
    ),
    natural_key=("seller_id",),
)
STG_PRODUCTS = Table(
    "stg_products",
    dict(
        product_id=ID,
        product_category_name=NAME,
        product_name_lenght=NUMBER_TEXT,
        product_description_lenght=NUMBER_TEXT,
        product_photos_qty=NUMBER_TEXT,
        product_weight_g=NUMBER_TEXT,
        product_length_cm=NUMBER_TEXT,
        product_height_cm=NUMBER_TEXT,
        product_width_cm=NUMBER_TEXT,
    ),
    natural_key=("product_id",),
)
STG_TRANSLATIONS = Table(
    "stg_category_translation",
    dict(product_category_name=NAME, product_category_name_english=NAME),
    optional=True,
)
STG_ORDERS = Table(
    "stg_orders",
    dict(
        order_id=ID,
        customer_id=ID,
        order_status=LABEL,
        order_purchase_timestamp=TIME_TEXT,
        order_approved_at=TIME_TEXT,
        order_delivered_carrier_date=TIME_TEXT,
        order_delivered_customer_date=TIME_TEXT,
        order_estimated_delivery_date=TIME_TEXT,
    ),
    natural_key=("order_id",),
)
GRAIN = ("order_id", "order_item_id")
STG_ITEMS = Table(
    "stg_order_items",
    dict(
        order_id=ID,
        order_item_id="int",
        product_id=ID,
        seller_id=ID,
        shipping_limit_date=TIME_TEXT,
        price=AMOUNT,
        freight_value=AMOUNT,
    ),
    natural_key=GRAIN,
)
STG_PAYMENTS = Table(
    "stg_order_payments",
    dict(
        order_id=ID,
        payment_sequential="int",
        payment_type=LABEL,
        payment_installments="int",
        payment_value=AMOUNT,
    ),
)
STG_REVIEWS = Table(
    "stg_order_reviews",
    dict(
        review_id=ID,
        order_id=ID,
        review_score="int",
        review_comment_title="string",
        review_comment_message="string",
        review_creation_date=TIME_TEXT,
        review_answer_timestamp=TIME_TEXT,
    ),
)
STG_GEOLOCATION = Table(
    "stg_geolocation",
    dict(
        geolocation_zip_code_prefix="string",
        geolocation_lat="double",
        geolocation_lng="double",
        geolocation_city="string",
        geolocation_state="string",
    ),
)

# The eight source CSV datasets, mapped to their staging tables.
DATASETS = {
    "customers": STG_CUSTOMERS,
    "sellers": STG_SELLERS,
    "products": STG_PRODUCTS,
    "category_translation": STG_TRANSLATIONS,
    "orders": STG_ORDERS,
    "order_items": STG_ITEMS,
    "order_payments": STG_PAYMENTS,
    "order_reviews": STG_REVIEWS,
}
CSV_LINES = Table(
    "csv_lines",
    dict(dataset="string", file_name="string", line_no="bigint", line_text="string"),
)
CSV_DAMAGED_LINES = Table("csv_damaged_lines", CSV_LINES.declared, optional=True)

# CDC logs: change metadata followed by the row's full after-image.

_CDC_METADATA_COLUMNS = dict(
    change_id="bigint", op="string", changed_at=TIME, captured_at=TIME
)
CDC_ORDERS = Table("cdc_orders", {**_CDC_METADATA_COLUMNS, **STG_ORDERS.declared})
CDC_CUSTOMERS = Table(
    "cdc_customers", {**_CDC_METADATA_COLUMNS, **STG_CUSTOMERS.declared}
)

# Star schema. Column names are in French because the dashboards depend on them.

DIM_DATE = Table(
    "dim_date",
    dict(
        date_key="int",
        full_date="date",
        annee="int",
        trimestre="int",
        mois="int",
        nom_mois="string",
        jour="int",
        jour_semaine="int",
        nom_jour="string",
        semaine_annee="int",
        est_weekend="int",
    ),
    primary_key="date_key",
    natural_key=("full_date",),
    required=(
        "annee",
        "trimestre",
        "mois",
        "nom_mois",
        "jour",
        "jour_semaine",
        "nom_jour",
        "semaine_annee",
        "est_weekend",
    ),
)
_ADDRESS_COLUMNS = dict(code_postal=ZIP_PREFIX, ville=NAME, etat=STATE)
DIM_CUSTOMER = Table(
    "dim_customer",
    dict(
        customer_key="bigint", customer_id=ID, customer_unique_id=ID, **_ADDRESS_COLUMNS
    ),
    primary_key="customer_key",
    natural_key=("customer_id",),
)
DIM_SELLER = Table(
    "dim_seller",
    dict(seller_key="bigint", seller_id=ID, **_ADDRESS_COLUMNS),
    primary_key="seller_key",
    natural_key=("seller_id",),
)
DIM_PRODUCT = Table(
    "dim_product",
    dict(
        product_key="bigint",
        product_id=ID,
        categorie_pt=NAME,
        categorie_en=NAME,
        poids_g="int",
        longueur_cm="int",
        hauteur_cm="int",
        largeur_cm="int",
        nb_photos="int",
    ),
    primary_key="product_key",
    natural_key=("product_id",),
)
DIM_STATUS = Table(
    "dim_order_status",
    dict(status_key="bigint", statut=LABEL, est_livree="int"),
    primary_key="status_key",
    natural_key=("statut",),
    required=("est_livree",),
    defaults={"est_livree": 0},
)
DIM_PAYMENT = Table(
    "dim_payment_type",
    dict(payment_key="bigint", type_paiement=LABEL),
    primary_key="payment_key",
    natural_key=("type_paiement",),
)
DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_SELLER, DIM_PRODUCT, DIM_STATUS, DIM_PAYMENT)

FACT_SALES = Table(
    "fact_sales",
    dict(
        sales_key="bigint",
        order_id=ID,
        order_item_id="int",
        date_key="int",
        customer_key="bigint",
        product_key="bigint",
        seller_key="bigint",
        status_key="bigint",
        payment_key="bigint",
        quantite="int",
        prix_unitaire=AMOUNT,
        frais_port=AMOUNT,
        montant_total=AMOUNT,
        delai_livraison="int",
        retard_livraison="int",
        note_avis="int",
    ),
    primary_key="sales_key",
    natural_key=GRAIN,
    required=(
        "date_key",
        "customer_key",
        "product_key",
        "seller_key",
        "status_key",
        "quantite",
        "prix_unitaire",
        "frais_port",
        "montant_total",
    ),
    parents=DIMENSIONS,
    folders={"annee_mois": "date_key DIV 100"},
    defaults={"quantite": 1, "frais_port": 0},
)
STAR = (*DIMENSIONS, FACT_SALES)
SALES_EXPORT = "sales_wide"
