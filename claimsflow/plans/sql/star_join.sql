-- uses: build_fact, current_patients, refresh_drugs, build_dim_date
SELECT
    f.fill_id, f.plan_paid_amount,
    patient.gender AS patient_gender, patient.state AS patient_state,
    prescriber.specialty AS prescriber_specialty, prescriber.state AS prescriber_state,
    pharmacy.channel AS pharmacy_channel, pharmacy.state AS pharmacy_state,
    billed.payer, billed.plan_type, drug.generic_name, drug.strength,
    calendar.year, calendar.month, calendar.day_of_week
FROM build_fact f
LEFT JOIN current_patients patient ON patient.patient_id = f.patient_id
LEFT JOIN (SELECT DISTINCT * FROM prescribers) prescriber ON prescriber.prescriber_id = f.prescriber_id
LEFT JOIN (SELECT DISTINCT * FROM pharmacies) pharmacy ON pharmacy.pharmacy_id = f.pharmacy_id
LEFT JOIN (SELECT DISTINCT * FROM health_plans) billed ON billed.plan_id = f.plan_id
LEFT JOIN refresh_drugs drug ON drug.ndc = f.ndc
LEFT JOIN build_dim_date calendar ON calendar.date_key = f.date_key
