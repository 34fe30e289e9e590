SELECT seq, slots_value, reasons, is_valid, slots
FROM checked_readings
