SELECT k.camera_id, k.video_path, k.frame_idx,
       coalesce(d.vehicle_boxes, 0) AS vehicle_boxes, coalesce(d.other_boxes, 0) AS other_boxes,
       f.frame_idx IS NOT NULL AS in_frames, coalesce(f.image IS NOT NULL, false) AS decoded
FROM (SELECT camera_id, video_path, frame_idx FROM frames
      UNION SELECT camera_id, video_path, frame_idx FROM detections) k
LEFT JOIN frames f USING (camera_id, video_path, frame_idx)
LEFT JOIN (SELECT camera_id, video_path, frame_idx,
                  count(*) FILTER (WHERE class_id IN (2, 3, 5, 7)) AS vehicle_boxes,
                  count(*) FILTER (WHERE class_id NOT IN (2, 3, 5, 7)) AS other_boxes
           FROM detections GROUP BY 1, 2, 3) d USING (camera_id, video_path, frame_idx)
