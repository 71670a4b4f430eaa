-- The current panel: per firm and month, the latest load (then the later day),
-- month-end dates, trimmed upper-case country codes, non-finite values as NULL.
WITH ranked AS (
  SELECT *, last_day(eom) AS month_end,
         row_number() OVER (PARTITION BY id, last_day(eom) ORDER BY ingested_at DESC, eom DESC) AS rn
  FROM stock_months
)
SELECT id, month_end AS eom, upper(trim(excntry)) AS excntry, ff49, size_grp,
       CASE WHEN isfinite(ret_exc_lead1m) THEN ret_exc_lead1m END AS ret_exc_lead1m,
       CASE WHEN isfinite(me) THEN me END AS me,
       CASE WHEN isfinite(be_me) THEN be_me END AS be_me,
       CASE WHEN isfinite(sale_me) THEN sale_me END AS sale_me,
       CASE WHEN isfinite(ni_me) THEN ni_me END AS ni_me,
       CASE WHEN isfinite(ocf_me) THEN ocf_me END AS ocf_me,
       CASE WHEN isfinite(fcf_me) THEN fcf_me END AS fcf_me,
       CASE WHEN isfinite(ebitda_mev) THEN ebitda_mev END AS ebitda_mev,
       CASE WHEN isfinite(div12m_me) THEN div12m_me END AS div12m_me,
       CASE WHEN isfinite(at_me) THEN at_me END AS at_me,
       CASE WHEN isfinite(gp_at) THEN gp_at END AS gp_at,
       CASE WHEN isfinite(ope_be) THEN ope_be END AS ope_be,
       CASE WHEN isfinite(cop_at) THEN cop_at END AS cop_at,
       CASE WHEN isfinite(ocf_at) THEN ocf_at END AS ocf_at,
       CASE WHEN isfinite(op_at) THEN op_at END AS op_at,
       CASE WHEN isfinite(niq_be) THEN niq_be END AS niq_be,
       CASE WHEN isfinite(at_gr1) THEN at_gr1 END AS at_gr1,
       CASE WHEN isfinite(sale_gr1) THEN sale_gr1 END AS sale_gr1,
       CASE WHEN isfinite(capx_gr1) THEN capx_gr1 END AS capx_gr1,
       CASE WHEN isfinite(inv_gr1) THEN inv_gr1 END AS inv_gr1,
       CASE WHEN isfinite(noa_gr1a) THEN noa_gr1a END AS noa_gr1a,
       CASE WHEN isfinite(emp_gr1) THEN emp_gr1 END AS emp_gr1,
       CASE WHEN isfinite(oaccruals_at) THEN oaccruals_at END AS oaccruals_at,
       CASE WHEN isfinite(taccruals_at) THEN taccruals_at END AS taccruals_at,
       CASE WHEN isfinite(chcsho_12m) THEN chcsho_12m END AS chcsho_12m,
       CASE WHEN isfinite(eqnpo_12m) THEN eqnpo_12m END AS eqnpo_12m,
       CASE WHEN isfinite(netis_at) THEN netis_at END AS netis_at,
       CASE WHEN isfinite(ret_1_0) THEN ret_1_0 END AS ret_1_0,
       CASE WHEN isfinite(ret_6_1) THEN ret_6_1 END AS ret_6_1,
       CASE WHEN isfinite(ret_12_1) THEN ret_12_1 END AS ret_12_1,
       CASE WHEN isfinite(ret_60_12) THEN ret_60_12 END AS ret_60_12,
       CASE WHEN isfinite(resff3_12_1) THEN resff3_12_1 END AS resff3_12_1,
       CASE WHEN isfinite(seas_1_1an) THEN seas_1_1an END AS seas_1_1an,
       CASE WHEN isfinite(beta_60m) THEN beta_60m END AS beta_60m,
       CASE WHEN isfinite(ivol_capm_21d) THEN ivol_capm_21d END AS ivol_capm_21d,
       CASE WHEN isfinite(ivol_ff3_21d) THEN ivol_ff3_21d END AS ivol_ff3_21d,
       CASE WHEN isfinite(rvol_21d) THEN rvol_21d END AS rvol_21d,
       CASE WHEN isfinite(rmax1_21d) THEN rmax1_21d END AS rmax1_21d,
       CASE WHEN isfinite(rmax5_21d) THEN rmax5_21d END AS rmax5_21d,
       CASE WHEN isfinite(rmax5_rvol_21d) THEN rmax5_rvol_21d END AS rmax5_rvol_21d,
       CASE WHEN isfinite(dolvol) THEN dolvol END AS dolvol,
       CASE WHEN isfinite(turnover_126d) THEN turnover_126d END AS turnover_126d,
       CASE WHEN isfinite(ami_126d) THEN ami_126d END AS ami_126d,
       CASE WHEN isfinite(bidaskhl_21d) THEN bidaskhl_21d END AS bidaskhl_21d,
       CASE WHEN isfinite(cash_at) THEN cash_at END AS cash_at,
       CASE WHEN isfinite(age) THEN age END AS age,
       CASE WHEN isfinite(z_score) THEN z_score END AS z_score,
       CASE WHEN isfinite(o_score) THEN o_score END AS o_score,
       CASE WHEN isfinite(f_score) THEN f_score END AS f_score,
       CASE WHEN isfinite(qmj) THEN qmj END AS qmj,
       CASE WHEN isfinite(mispricing_mgmt) THEN mispricing_mgmt END AS mispricing_mgmt,
       CASE WHEN isfinite(niq_su) THEN niq_su END AS niq_su,
       ingested_at
FROM ranked
WHERE rn = 1
