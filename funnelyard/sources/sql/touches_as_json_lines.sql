FROM touch_log
