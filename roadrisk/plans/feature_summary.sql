SELECT count(*) AS n_rows, CAST(19 AS INTEGER) AS n_features,
       ['flow_count', 'speed_mean_mps', 'occupancy_mean', 'speed_mean_kmh', 'flow_t', 'speed_t',
        'occ_t', 'flow_mean_3', 'flow_std_3', 'flow_cv_3', 'flow_delta_1', 'speed_mean_3',
        'speed_std_3', 'speed_cv_3', 'speed_delta_1', 'occ_mean_3', 'occ_std_3', 'occ_cv_3',
        'occ_delta_1'] AS feature_names,
       CAST(coalesce(sum(risk_label), 0) AS BIGINT) AS n_positive
FROM risk_windows
