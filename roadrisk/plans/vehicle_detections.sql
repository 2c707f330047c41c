SELECT * FROM detections WHERE class_id IN (2, 3, 5, 7)
