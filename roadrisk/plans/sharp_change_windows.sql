SELECT camera_id, video_path, window_start_sec, speed_t, speed_delta_1, flow_t, flow_delta_1,
       risk_label
FROM risk_windows WHERE abs(speed_delta_1) >= 20 OR abs(flow_delta_1) >= 5
