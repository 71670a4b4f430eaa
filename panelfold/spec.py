"""Column roles of the monthly firm panel."""

from __future__ import annotations

ID = "id"
TIME = "eom"
TARGET = "ret_exc_lead1m"
COUNTRY = "excntry"
INDUSTRY = "ff49"
SIZE_GROUP = "size_grp"
LOADED_AT = "ingested_at"

# The 51 firm characteristics of the panel, in panel column order:
# value, profitability, investment, momentum, risk and liquidity, quality, surprise.
FEATURES: tuple[str, ...] = (
    "me", "be_me", "sale_me", "ni_me", "ocf_me", "fcf_me", "ebitda_mev", "div12m_me", "at_me",
    "gp_at", "ope_be", "cop_at", "ocf_at", "op_at", "niq_be",
    "at_gr1", "sale_gr1", "capx_gr1", "inv_gr1", "noa_gr1a", "emp_gr1", "oaccruals_at",
    "taccruals_at", "chcsho_12m", "eqnpo_12m", "netis_at",
    "ret_1_0", "ret_6_1", "ret_12_1", "ret_60_12", "resff3_12_1", "seas_1_1an",
    "beta_60m", "ivol_capm_21d", "ivol_ff3_21d", "rvol_21d", "rmax1_21d", "rmax5_21d",
    "rmax5_rvol_21d", "dolvol", "turnover_126d", "ami_126d", "bidaskhl_21d",
    "cash_at", "age", "z_score", "o_score", "f_score", "qmj", "mispricing_mgmt",
    "niq_su",
)

# Categorical codes of the panel, in the order pairs are reported.
CATEGORICALS: tuple[str, ...] = (COUNTRY, SIZE_GROUP, INDUSTRY)

# Column order of the current (cleaned) panel.
PANEL_COLUMNS: tuple[str, ...] = (
    (ID, TIME, COUNTRY, INDUSTRY, SIZE_GROUP, TARGET) + FEATURES + (LOADED_AT,)
)
