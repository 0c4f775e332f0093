"""Input table schemas and ingestion requirements."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

TIMESTAMP_TYPE = "timestamp_ntz"


@dataclass(frozen=True)
class Feed:
    """Definition of a raw input table.

    Attributes:
        table: Table name in the input folder.
        dataset: Dataset label used in reports and uploads.
        names: Whitespace-separated column names.
        other_types: Data types of the non-string columns.
        account_names: Accepted aliases of the account number column, with the preferred one first.
        required: Columns required to load the table.
    """

    table: str
    dataset: str
    names: str
    other_types: Mapping[str, str] = field(hash=False)
    account_names: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to data type, in schema order."""
        return {
            name: self.other_types.get(name, "string") for name in self.names.split()
        }

    @property
    def clean_types(self) -> dict[str, str]:
        """Like ``types``, with the account column renamed to ``account_id``."""
        return {
            "account_id" if name in self.account_names else name: dtype
            for name, dtype in self.types.items()
        }

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.types.items())


MANDATES = Feed(
    table="mandates",
    dataset="mandate",
    names="""
        tblid transactionid aadhaarno uidaiauthenticated cardno expiry cvv pin npci_refmsgid credttm id catcode
        utilcode catdesc name spn_bnk_nm mndtreqid mndtid mndt_type schm_nm seqtp frqcy frstcolltndt fnlcolltndt
        colltnamt maxamt dbtr_nm dbtr_accno dbtr_acct_type dbtr_cons_ref_no dbtr_phone dbtr_mobile dbtr_email
        dbtr_pan craccdtl_nm craccdtl_accno craccdtl_mmbid requestreceivedtime mnd_status mnd_mode mnd_status_code
        request_type txn_dest usr_id
    """,
    other_types={"tblid": "bigint"},
    account_names=("account_id", "account_hash", "dbtr_accno"),
    required=("account_id", "credttm", "colltnamt"),
)

LOGINS = Feed(
    table="logins",
    dataset="login",
    names="""
        app_id fld_lgin_cnt frst_lgin_dte_day frst_lgin_tme_day lst_lgin_dte lst_lgin_dev_id lst_lgin_ip
        lst_lgin_loctn lst_lgin_tme lst_lgout_dte lst_lgout_tme stat usr_id prcs_dte od_dte full_dte yr_mth_nbr
    """,
    other_types={
        "fld_lgin_cnt": "bigint",
        "frst_lgin_dte_day": TIMESTAMP_TYPE,
        "lst_lgin_dte": TIMESTAMP_TYPE,
        "lst_lgout_dte": TIMESTAMP_TYPE,
        "prcs_dte": TIMESTAMP_TYPE,
        "od_dte": TIMESTAMP_TYPE,
        "full_dte": TIMESTAMP_TYPE,
        "yr_mth_nbr": "bigint",
    },
    required=("usr_id",),
)
# The date and time-of-day columns that form a login record's start timestamp.
LOGIN_TIME_COLUMNS = ("frst_lgin_dte_day", "frst_lgin_tme_day")

DEPOSITS = Feed(
    table="deposits",
    dataset="fd",
    names="""
        fd_a_c_no_in_ssfb fd_creation_date fd_amount tenure roi interest_payout_type nominee_captured_existing_new
        linked_fino_a_c_no linked_fino_a_c_product_code linked_fino_a_c_dp_activation_date linked_fino_a_c_cif
        linked_fino_a_c_customer_name linked_fino_a_c_customer_dob pan_flag user_type_mer_fos_sourced_fd
        user_id_mer_fos_sourced_fd user_name_mer_fos_sourced_fd branch_code branch_name new_dist state_new new_zone
        channelid user_class fd_closure_date fdstatus r1 r2 r3 r4 lgr_bal mab
    """,
    other_types={
        "fd_creation_date": TIMESTAMP_TYPE,
        "roi": "double",
        "linked_fino_a_c_product_code": "bigint",
        "branch_code": "bigint",
        "channelid": "bigint",
        "fdstatus": "bigint",
    },
    account_names=("account_id", "linked_fino_a_c_no", "linked_fino_account"),
    required=("account_id", "fd_amount"),
)

ACCOUNT_LINKS = Feed(
    table="account_links",
    dataset="link",
    names="usr_id account_id linked_at",
    other_types={"linked_at": TIMESTAMP_TYPE},
    required=("usr_id", "account_id"),
)

DECISIONS = Feed(
    table="analyst_decisions",
    dataset="decision",
    names="decision_id transactionid decided_at analyst analyst_decision customer_confirmation final_label note",
    other_types={"decision_id": "bigint", "decided_at": TIMESTAMP_TYPE},
)

REPORT_ROWS = Feed(
    table="deposit_report_rows",
    dataset="report",
    names="report_id row_no cells",
    other_types={"report_id": "bigint", "row_no": "int", "cells": "array<string>"},
)

WORKBOOKS = Feed(
    table="workbooks",
    dataset="workbook",
    names="workbook_id file_name dataset uploaded_at content",
    other_types={
        "workbook_id": "bigint",
        "uploaded_at": TIMESTAMP_TYPE,
        "content": "binary",
    },
)

THRESHOLD_CONFIGS = Feed(
    table="threshold_configs",
    dataset="config",
    names="config_id config_name saved_at config_json",
    other_types={"config_id": "bigint", "saved_at": TIMESTAMP_TYPE},
)

# The three tables that the bank exports, and that users may upload as workbooks.
BANK_FEEDS = (LOGINS, MANDATES, DEPOSITS)
