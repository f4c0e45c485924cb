WITH cells AS $history_numbers FROM $failed_tests
