"""Descriptions of the insurance feature views, features, request inputs and computed outputs."""

from riskloom.sources.tables import (
    CLAIM_AGGREGATES,
    CLAIMS,
    CREDIT,
    LABS,
    POLICIES,
    PROFILES,
    PROVIDER_FEATURES,
    PROVIDERS,
    RISK,
    TRANSACTION_FEATURES,
)

VIEW_DESCRIPTIONS = {
    PROFILES: "Who the customer is, where they live and how long they have been insured",
    CREDIT: "The customer's latest credit report",
    RISK: "The outside bureau's latest assessment of the customer",
    POLICIES: "The cover, price terms and discounts of a policy",
    CLAIMS: "The latest state of a single claim",
    LABS: "The customer's latest medical test results",
    PROVIDERS: "The directory entry of a clinic, shop or contractor",
    CLAIM_AGGREGATES: "Totals and rates over all of a customer's claims",
    PROVIDER_FEATURES: "A provider's volume, billing and referrals, as its claims show them",
    TRANSACTION_FEATURES: "A payment, with the customer's activity just before it",
}

FEATURE_DESCRIPTIONS = {
    PROFILES: {
        "age": "Completed years of life when the profile was recorded",
        "gender": "Gender as the customer gave it",
        "marital_status": "Whether the customer is single, married, divorced or widowed",
        "occupation": "The line of work that the customer is in",
        "education_level": "The furthest stage of schooling that was completed",
        "state": "Two-letter code of the state of the home address",
        "zip_code": "Postal code of the home address, as text so that leading zeros stay",
        "urban_rural": "How densely settled the home area is",
        "region_risk_zone": "Rating zone of the home area, from 1 (cheapest) to 5 (dearest)",
        "customer_tenure_months": "Months since the customer first took out cover",
        "num_policies": "How many policies the customer says they hold",
        "loyalty_tier": "The level reached in the loyalty scheme",
        "has_agent": "True if an agent looks after the account",
    },
    CREDIT: {
        "credit_score": "The bureau's credit score, normally from 300 (worst) to 850 (best)",
        "credit_score_tier": "The credit score as a letter, from A (800 or more) to F (under 580)",
        "credit_score_change_3m": "Points by which the credit score rose or fell in three months",
        "credit_history_length_months": "Months since the oldest credit account was opened",
        "num_credit_accounts": "Loans and credit lines that the report lists",
        "num_delinquencies": "Debts that the report lists as overdue",
        "bankruptcy_flag": "True if the report records a bankruptcy",
        "annual_income": "Income per year, in dollars",
        "debt_to_income_ratio": "Debt payments relative to income",
        "payment_history_score": "How punctually debts have been paid; higher is better",
        "insurance_score": "The score that the bureau derives from credit data for insurers",
        "prior_coverage_lapse": "True if the customer has been without cover for a time",
    },
    RISK: {
        "overall_risk_score": "The bureau's summary of all risks, from 0 (safest) to 100",
        "claims_risk_score": "How likely the bureau thinks a claim is; higher is likelier",
        "fraud_risk_score": "How likely the bureau thinks fraud is; higher is likelier",
        "churn_risk_score": "How likely the bureau thinks the customer is to leave",
        "num_claims_1y": "Claims of the past year, by the bureau's count",
        "num_claims_3y": "Claims of the past three years, by the bureau's count",
        "total_claims_amount_1y": "Dollars claimed in the past year, by the bureau's count",
        "avg_claim_amount": "Dollars per claim on average, by the bureau's count",
        "policy_changes_1y": "Times that cover was altered in the past year",
        "late_payments_1y": "Premiums of the past year that were paid after they fell due",
        "inquiry_count_30d": "Times that the customer asked for a quote in thirty days",
        "driving_violations_3y": "Traffic offences of the past three years",
        "at_fault_accidents_3y": "Accidents that the customer caused in the past three years",
        "dui_flag": "True if the customer has a record of driving under the influence",
        "risk_segment": "The overall risk as low (under 40), medium (under 70) or high",
        "underwriting_tier": "The overall risk as preferred, standard, substandard or decline",
    },
    POLICIES: {
        "customer_id": "The policyholder",
        "policy_type": "The line of business, such as Auto or Home",
        "product_number": "The product within that line",
        "coverage_amount": "The most that the policy pays, in dollars",
        "deductible": "Dollars of each loss that the holder bears",
        "premium_rate": "Yearly premium per dollar of cover",
        "policy_start_date": "The first day of cover, as the source wrote it",
        "policy_term_months": "Months for which the policy runs",
        "days_until_renewal": "Days that were left of the term when this version was recorded",
        "has_collision": "True if crash damage to the insured car is covered",
        "has_comprehensive": "True if theft and other damage to the car are covered",
        "has_liability": "True if harm done to others is covered",
        "has_uninsured_motorist": "True if harm done by drivers without insurance is covered",
        "has_roadside": "True if help at a breakdown is included",
        "multi_policy_discount": "True if the price is reduced for holding several policies",
        "safe_driver_discount": "True if the price is reduced for a clean driving record",
        "paperless_discount": "True if the price is reduced for taking documents online",
        "total_discount_pct": "All reductions together, in percent",
        "vehicle_year": "Model year of the insured car",
        "vehicle_make": "Maker of the insured car",
        "vehicle_value": "What the insured car is worth, in dollars",
    },
    CLAIMS: {
        "customer_id": "Who filed the claim",
        "policy_id": "The policy that it is filed under",
        "provider_id": "Who does the repair or treatment",
        "referring_provider_id": "Who sent the customer to that provider",
        "claim_type": "The kind of loss, such as Collision or Medical",
        "claim_subtype": "A finer kind within the type",
        "claim_status": "Where the claim stands: open, approved, denied or closed",
        "claim_amount_requested": "Dollars asked for",
        "claim_amount_approved": "Dollars granted; null while the claim is open",
        "claim_amount_paid": "Dollars paid out; null while the claim is open",
        "approval_ratio": "The share of the request that the adjuster proposes to grant",
        "paid_ratio": "The share of the grant that the adjuster proposes to pay",
        "days_to_first_contact": "Days from filing until the customer heard back",
        "days_to_settlement": "Days from filing until the claim was settled",
        "claim_age_days": "Days since filing when this version was recorded",
        "injury_flag": "True if someone was hurt",
        "fatality_flag": "True if someone died",
        "litigation_flag": "True if the claim has gone to court",
        "attorney_represented": "True if a lawyer acts for the claimant",
        "num_parties_involved": "People and firms that the loss concerns",
        "siu_referral": "True if the claim was handed to the fraud investigators",
        "fraud_score": "The adjuster's rating of how suspect the claim is",
        "suspicious_indicators_count": "Warning signs that the adjuster noted",
        "adjuster_id": "Who handles the claim",
        "adjuster_workload": "Claims that this adjuster has in hand",
        "priority_score": "The adjuster's rating of how urgent the claim is",
    },
    LABS: {
        "latest_test_date": "The day of the test, as the laboratory wrote it",
        "test_provider": "The laboratory that ran the test",
        "overall_health_score": "All results in one figure; higher is healthier",
        "cardiovascular_score": "Health of heart and circulation",
        "metabolic_score": "Health of the metabolism",
        "liver_function_score": "Health of the liver",
        "kidney_function_score": "Health of the kidneys",
        "bmi_category": "The band of weight relative to height",
        "smoker_status": "Whether the customer smokes, once did or never has",
        "blood_pressure_category": "The band of the blood pressure reading",
        "cholesterol_category": "The band of total cholesterol",
        "diabetes_risk_level": "How likely diabetes is judged to be",
        "glucose_category": "The band of blood sugar at the test",
        "a1c_category": "The band of blood sugar over recent months",
        "ldl_category": "The band of low-density cholesterol",
        "hdl_category": "The band of high-density cholesterol",
        "triglycerides_category": "The band of blood fats",
        "health_trend_6m": "Which way health has moved in half a year",
        "risk_trend_6m": "Which way medical risk has moved in half a year",
        "num_abnormal_results": "Readings outside their normal range",
        "regular_checkups_flag": "True if the customer sees a doctor routinely",
        "medication_adherence_score": "How faithfully prescriptions are followed",
    },
    PROVIDERS: {
        "provider_name": "The trading name, which need not be unique",
        "provider_type": "The kind of business",
        "specialty": "The medical field; null for other providers",
        "network_status": "The terms on which the insurer works with the provider",
        "quality_score": "Rating of the provider's work",
        "patient_satisfaction_score": "How content its clients say they are",
        "cost_efficiency_score": "Rating of value for money",
        "outcome_score": "Rating of how well its cases turn out",
        "fraud_risk_score": "Rating of how likely it is to bill falsely",
        "siu_investigation_count": "Times that fraud investigators have looked into it",
        "suspended_flag": "True while it is barred from new work",
        "state": "Two-letter code of the state in which it works",
        "region": "The part of the country in which it works",
        "urban_rural": "How densely settled its area is",
        "accredited_flag": "True if a professional body has certified it",
        "years_in_network": "Years since it first worked with the insurer",
    },
    CLAIM_AGGREGATES: {
        "total_claims_lifetime": "All claims ever filed",
        "claims_count_1y": "Claims filed in the past year",
        "claims_count_3y": "Claims filed in the past three years",
        "claims_count_5y": "Claims filed in the past five years",
        "total_claims_amount_lifetime": "All dollars ever asked for",
        "total_claims_amount_1y": "Dollars asked for in the past year",
        "total_claims_amount_3y": "Dollars asked for in the past three years",
        "avg_claim_amount": "Dollars asked for per claim",
        "max_claim_amount": "The largest single request",
        "avg_days_between_claims": "The mean gap from one claim to the next; 0 with fewer than two",
        "days_since_last_claim": "Days since the latest claim; 9999 if there is none",
        "claim_frequency_score": "A third of the number of claims, and at most 1",
        "pct_claims_approved": "The share of claims that were approved, from 0 to 1",
        "pct_claims_denied": "The share of claims that were denied, from 0 to 1",
        "avg_approval_ratio": "The share of a request that is granted, on average",
        "fraud_claims_count": "Claims whose fraud score reaches the threshold",
        "siu_referral_count": "Claims that were handed to the fraud investigators",
        "suspicious_claim_ratio": "The share of claims with a warning sign",
        "auto_claims_count": "Claims for damage to cars",
        "property_claims_count": "Claims for damage to property",
        "liability_claims_count": "Claims for harm done to others",
        "medical_claims_count": "Claims for treatment",
        "avg_settlement_days": "Days from filing to settlement, on average",
        "litigation_rate": "The share of claims that went to court",
    },
    PROVIDER_FEATURES: {
        "claims_volume_monthly": "Claims in the last full month",
        "unique_patients_monthly": "Different customers in the last full month",
        "avg_claim_amount": "Dollars asked for per claim in the last full month",
        "billing_anomaly_score": "How its bills compare with those of all providers for the same kinds of claim",
        "referral_count_to": "Claims that other providers sent to it",
        "referral_count_from": "Claims that it sent to other providers",
        "referral_partners": "Providers with which it has exchanged referrals",
        "network_centrality_score": "How central it is among all referrals, from 0 to 1",
    },
    TRANSACTION_FEATURES: {
        "customer_id": "Who paid",
        "amount": "Dollars paid",
        "origin": "Whether the payment is known from history or only from the stream",
        "risk_score": "The payment gateway's rating of the payment",
        "is_first_transaction": "True for the customer's earliest payment",
        "minutes_since_last_txn": "Whole minutes since the customer's payment before",
        "txn_count_last_hour": "The customer's earlier payments within an hour",
        "txn_count_last_24h": "The customer's earlier payments within a day",
        "event_timestamp": "When the payment was made, in UTC",
    },
}

REQUEST_INPUT_DESCRIPTIONS = {
    "requested_coverage": "Dollars of cover that the quote is for",
    "requested_deductible": "Dollars of each loss that the customer would bear",
    "policy_type": "The line of business that is asked about",
    "term_months": "Months for which the cover would run",
    "additional_drivers": "Drivers to be covered besides the customer",
    "vehicle_age": "Years since the car was built",
}
PREMIUM_OUTPUT_DESCRIPTIONS = {
    "age_factor": "Multiplier for the customer's age",
    "location_factor": "Multiplier for the rating zone",
    "vehicle_age_factor": "Multiplier for the car's age",
    "coverage_factor": "Multiplier for the amount of cover",
    "deductible_credit": "Multiplier that rewards a higher deductible",
    "estimated_base_premium": "The base rate times the five multipliers, in dollars a year",
    "estimated_monthly_premium": "A twelfth of the annual premium",
    "estimated_annual_premium": "The base premium after the adjustment for credit",
}
DECISION_OUTPUT_DESCRIPTIONS = {
    "underwriting_risk_score": "The scorecard's points for this request; higher is riskier",
    "quote_tier": "The underwriting tier that those points fall in",
    "decision": "Whether to accept, refer or decline the request",
    "reasons": "The scorecard's rules that applied",
}
