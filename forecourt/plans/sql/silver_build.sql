-- The rows of every stored fact table and mart.
SELECT 'fact_rentals' AS table_name, count(*) AS row_count FROM current_rentals
UNION ALL SELECT 'fact_reservations', count(*) FROM current_reservations
UNION ALL SELECT 'fact_rental_charges', count(*) FROM current_rental_charges
UNION ALL SELECT 'fact_reservation_charges', count(*) FROM current_reservation_charges
UNION ALL SELECT 'calendar_days', count(*) FROM calendar_days
UNION ALL SELECT 'vehicle_class_decode', count(*) FROM vehicle_class_decode
UNION ALL SELECT 'daily_fx_rates', count(*) FROM daily_fx_rates
UNION ALL SELECT 'rentals_enriched', count(*) FROM rentals_enriched
UNION ALL SELECT 'live_charges', count(*) FROM live_charges
UNION ALL SELECT 'daily_close', count(*) FROM daily_close
UNION ALL SELECT 'contract_360', count(*) FROM contract_360
UNION ALL SELECT 'charge_detail', count(*) FROM charge_detail
UNION ALL SELECT 'contract_summary', count(*) FROM contract_summary
UNION ALL SELECT 'availability_grid', count(*) FROM availability_grid
UNION ALL SELECT 'annual_kpis', count(*) FROM annual_kpis
UNION ALL SELECT 'annual_demand', count(*) FROM annual_demand
UNION ALL SELECT 'segment_demand', count(*) FROM segment_demand
UNION ALL SELECT 'monthly_utilization', count(*) FROM monthly_utilization
UNION ALL SELECT 'fleet_segments', count(*) FROM fleet_segments
UNION ALL SELECT 'segment_kpis', count(*) FROM segment_kpis
UNION ALL SELECT 'advisor_days', count(*) FROM advisor_days
