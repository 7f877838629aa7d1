SELECT * FROM slot_causes
