"""Declared column types of the ERP snapshot tables.

Ids are ``bigint``, money ``decimal(18,2)``, quantities and rates
``decimal(18,4)``, times ``timestamp_ntz``. A scan can check a table
against these declarations before any work starts.
"""

from __future__ import annotations

MONEY = "decimal(18,2)"
QTY = "decimal(18,4)"

_LEDGER_LINE = {
    "id": "bigint", "move_id": "bigint", "account_id": "bigint", "partner_id": "bigint",
    "name": "string", "date": "date", "parent_state": "string", "debit": MONEY,
    "credit": MONEY, "balance": MONEY, "amount_residual": MONEY, "reconciled": "boolean",
    "full_reconcile_id": "bigint", "create_date": "timestamp_ntz",
}

DECLARED: dict[str, dict[str, str]] = {
    "account_account": {
        "id": "bigint", "code": "string", "name": "string", "internal_type": "string",
        "internal_group": "string", "reconcile": "boolean", "deprecated": "boolean",
    },
    "account_tax": {
        "id": "bigint", "name": "string", "amount": QTY, "type_tax_use": "string",
        "active": "boolean",
    },
    "partner": {
        "id": "bigint", "name": "string", "email": "string", "vat": "string",
        "type": "string", "tz": "string", "active": "boolean", "is_company": "boolean",
        "parent_id": "bigint", "country_id": "bigint", "create_uid": "bigint",
        "write_uid": "bigint", "create_date": "timestamp_ntz", "write_date": "timestamp_ntz",
    },
    "product": {
        "id": "bigint", "name": "string", "default_code": "string",
        "detailed_type": "string", "list_price": MONEY, "active": "boolean",
        "categ_id": "bigint", "uom_id": "bigint", "create_date": "timestamp_ntz",
        "write_date": "timestamp_ntz",
    },
    "sale_order": {
        "id": "bigint", "name": "string", "state": "string", "partner_id": "bigint",
        "user_id": "bigint", "warehouse_id": "bigint", "date_order": "timestamp_ntz",
        "amount_untaxed": MONEY, "amount_tax": MONEY, "amount_total": MONEY,
        "create_date": "timestamp_ntz", "write_date": "timestamp_ntz",
    },
    "sale_order_line": {
        "id": "bigint", "order_id": "bigint", "sequence": "bigint", "product_id": "bigint",
        "name": "string", "product_uom_qty": QTY, "price_unit": MONEY,
        "tax_ids": "array<bigint>", "price_subtotal": MONEY, "price_tax": MONEY,
        "price_total": MONEY,
    },
    "account_move": {
        "id": "bigint", "name": "string", "move_type": "string", "state": "string",
        "payment_state": "string", "journal_id": "bigint", "partner_id": "bigint",
        "invoice_user_id": "bigint", "invoice_origin": "string", "invoice_date": "date",
        "invoice_date_due": "date", "amount_total": MONEY, "amount_residual": MONEY,
        "create_uid": "bigint", "create_date": "timestamp_ntz", "write_date": "timestamp_ntz",
    },
    "move_line": dict(_LEDGER_LINE),
    "target_move_line": dict(_LEDGER_LINE),
    "partial_reconcile": {
        "id": "bigint", "debit_move_id": "bigint", "credit_move_id": "bigint",
        "amount": MONEY, "full_reconcile_id": "bigint", "max_date": "date",
        "create_date": "timestamp_ntz",
    },
    "mail_message": {
        "id": "bigint", "model": "string", "res_id": "bigint", "body": "string",
        "date": "timestamp_ntz", "message_type": "string", "subtype_id": "bigint",
        "author_id": "bigint", "create_uid": "bigint", "create_date": "timestamp_ntz",
    },
    "id_map": {"model": "string", "src_id": "bigint", "dst_id": "bigint"},
}

# Model names of the crosswalk and the snapshot table that holds each model.
MODEL_TABLES = {
    "res.partner": "partner",
    "product.template": "product",
    "sale.order": "sale_order",
    "account.move": "account_move",
    "account.move.line": "move_line",
    "account.account": "account_account",
    "account.tax": "account_tax",
}
