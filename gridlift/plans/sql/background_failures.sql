WITH cells AS $background_numbers FROM $failed_tests
