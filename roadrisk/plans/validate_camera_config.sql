SELECT camera_id, reason IS NULL AS valid, reason, roi_area FROM (
  SELECT camera_id,
         CASE WHEN roi IS NULL OR roi.x_min IS NULL OR roi.x_max IS NULL OR roi.y_min IS NULL
                   OR roi.y_max IS NULL OR meters_per_pixel_y IS NULL OR counting_line_y IS NULL
                   OR time_window_sec IS NULL THEN 'missing'
              WHEN (roi.x_max - roi.x_min) * (roi.y_max - roi.y_min) <= 0 THEN 'roi_area'
              WHEN time_window_sec <= 0 THEN 'window' END AS reason,
         (roi.x_max - roi.x_min) * (roi.y_max - roi.y_min) AS roi_area
  FROM cameras)
